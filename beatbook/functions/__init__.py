"""Column expressions, all built from Spark functions and independent of the session time zone."""
