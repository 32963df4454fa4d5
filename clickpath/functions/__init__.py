"""Column expressions and join helpers built from Spark's own functions."""
