"""Readers for exports and tables, and writers for reports and incrementally updated tables."""
