"""Structured Streaming jobs: messages and export lines arriving in batches."""
