"""Structured Streaming jobs over the event export."""
