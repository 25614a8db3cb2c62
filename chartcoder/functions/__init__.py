"""Column expressions: each function takes columns and returns a column, using built-in functions only."""
