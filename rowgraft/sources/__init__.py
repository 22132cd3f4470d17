"""Enrichment sources: keyed tables, dated events, user-defined code and crosswalks."""
