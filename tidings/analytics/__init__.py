"""Analytical queries over loaded events. Each function takes DataFrames and returns a DataFrame.

Rows are not deduplicated, and strings are compared exactly. Every report aggregates events before any join or
window function, so window partition size is bounded by the number of dates or codes, not by the data volume.
"""
