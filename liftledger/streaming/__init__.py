"""Structured Streaming jobs over the visit feed."""
