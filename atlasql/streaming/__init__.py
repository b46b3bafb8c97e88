"""Structured Streaming jobs over arriving features and export lines."""
