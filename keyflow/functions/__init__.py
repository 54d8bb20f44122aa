"""Column expressions: tokenising, access-line parsing, strict numbers and user functions."""
