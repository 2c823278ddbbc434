"""Structured Streaming jobs over arriving cost records and export lines."""
