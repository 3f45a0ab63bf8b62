"""Structured Streaming jobs over the delivered feed."""
