"""Column expressions composed of built-in Spark functions. They never raise on any input value."""
