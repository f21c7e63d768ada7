"""Structured Streaming jobs that incrementally update a table as readings arrive."""
