"""Catalog table management: registration, caching, inserts, merges and query benchmarking."""
