"""Column functions: payload checks, parsing, encoding and text normalization."""
