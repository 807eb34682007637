"""Column expressions for time arithmetic, tokenization, text formatting and JSON parsing."""
