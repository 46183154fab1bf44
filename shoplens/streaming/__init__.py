"""Structured Streaming jobs over raw exports arriving as files."""
