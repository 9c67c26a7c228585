"""Structured Streaming jobs over the live click feed."""
