"""Raised cases: enrichment, data quality, current versions and stored weekly counts."""
