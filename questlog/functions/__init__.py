"""Column expressions for parsing, rounding and similarity."""
