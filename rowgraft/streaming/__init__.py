"""Incremental enrichment and aggregation with Structured Streaming."""
