"""End-to-end enrichment pipelines composed of sources, crosswalks and checks."""
