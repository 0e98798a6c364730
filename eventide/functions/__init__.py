"""Column-level helpers built only from Spark SQL built-in functions."""
