"""Structured Streaming jobs over the live check-in message feed."""
