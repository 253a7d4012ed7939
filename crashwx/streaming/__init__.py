"""Structured Streaming jobs over published crash records."""
