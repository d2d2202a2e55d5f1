"""Storage layer: folders on any Hadoop file system, scratch space and saved tables."""
