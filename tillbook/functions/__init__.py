"""Column expressions built only from native Spark functions, so executors need no Python."""
