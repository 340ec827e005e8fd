"""Structured Streaming jobs over the raw drop."""
