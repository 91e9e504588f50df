"""Structured Streaming jobs over catalog export files as they arrive."""
