"""Column -> Column helpers built from Spark's own functions (no Python UDFs)."""
