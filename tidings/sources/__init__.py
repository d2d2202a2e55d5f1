"""Readers for raw text files, zip archives, JSON Lines and the Parquet tables in a data directory."""
