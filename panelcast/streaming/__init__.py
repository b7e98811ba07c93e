"""Structured Streaming jobs over arriving monthly readings."""
