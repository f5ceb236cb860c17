"""Column expressions for text, term weights and vectors."""
