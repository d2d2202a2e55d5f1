"""Column expressions for event data, using only built-in Spark functions."""
