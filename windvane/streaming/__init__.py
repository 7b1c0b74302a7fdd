"""Structured Streaming jobs over topics: parse, windows, state and upserts."""
