"""Column expressions for words, text records and timestamps."""
