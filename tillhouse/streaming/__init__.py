"""Structured Streaming jobs over till files as they land."""
