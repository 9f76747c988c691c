"""Column expressions: epoch conversions, calendar parts, text keys and row keys."""
