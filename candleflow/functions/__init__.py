"""Column expressions: payload parsing, encoding, epochs and topic names."""
