"""Structured Streaming jobs over raw review lines as they land."""
