"""Column functions: text, number, timestamp, code and unit normalization."""
