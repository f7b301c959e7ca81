"""Structured Streaming jobs that process new files from input directories."""
