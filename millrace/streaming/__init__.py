"""Structured Streaming jobs over landed line files, with exactly-once keyed results."""
