"""Output writers. Each writes to a new path or appends to a folder; none overwrites existing data."""
