"""Column expressions and SQL quoting helpers that use only built-in Spark functions."""
