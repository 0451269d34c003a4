"""Column expressions for JSON values, timestamps, exact ratios and distances."""
