"""Structured Streaming jobs over arriving payment messages and screening results."""
