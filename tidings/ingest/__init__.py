"""Ingestion of downloaded archives and raw files into tables, with data quality checks."""
