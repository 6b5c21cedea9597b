"""Column expressions for the scheme's row-level rules, using built-in Spark functions."""
