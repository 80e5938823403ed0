"""Structured Streaming jobs: reviews and export lines processed as they arrive."""
