"""Structured Streaming jobs over flight files as they land."""
