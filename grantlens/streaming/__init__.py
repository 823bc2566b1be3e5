"""Structured Streaming versions of the incremental loads and running counts."""
