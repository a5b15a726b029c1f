"""Column expressions for cleaning text, numbers, monthly periods and JSON."""
