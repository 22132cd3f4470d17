"""Aggregations and models built on the open data and on enriched datasets."""
