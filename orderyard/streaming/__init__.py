"""Structured Streaming jobs over landed order files and an exactly-once
database sink."""
