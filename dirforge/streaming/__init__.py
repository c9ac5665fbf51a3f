"""Structured Streaming jobs: the appending CSV export, raw or cleaned."""
