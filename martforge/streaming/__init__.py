"""Structured Streaming jobs over delta files as they arrive."""
