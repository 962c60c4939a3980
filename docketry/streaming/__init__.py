"""Structured Streaming jobs that incrementally update tables as lists, pages and exports arrive."""
