"""Structured Streaming jobs over the arrival stream."""
