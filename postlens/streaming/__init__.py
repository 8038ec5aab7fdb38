"""Structured Streaming jobs over export lines that arrive in collection order."""
