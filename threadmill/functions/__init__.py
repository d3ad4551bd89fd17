"""Column expressions for text, numbers, timestamps, regex patterns and vectors."""
