"""Column expressions composed from Spark built-in functions, shared by batch and streaming queries."""
