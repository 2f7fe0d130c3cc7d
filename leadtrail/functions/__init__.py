"""Column expressions and DataFrame utilities shared by the operators."""
