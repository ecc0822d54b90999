"""Column expressions: payload parsing, rates, report formatting, hashing."""
