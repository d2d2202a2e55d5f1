"""General-purpose DataFrame operations that are robust to key skew."""
