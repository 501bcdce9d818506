"""Structured Streaming jobs over arriving sensor lines."""
