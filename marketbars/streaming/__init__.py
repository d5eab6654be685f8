"""Structured Streaming jobs over landed provider replies."""
