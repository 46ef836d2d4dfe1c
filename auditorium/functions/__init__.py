"""Column-level helpers; each returns a native Spark expression."""
