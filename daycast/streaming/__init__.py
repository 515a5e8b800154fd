"""Structured Streaming jobs over arriving declaration rows."""
