"""Structured Streaming jobs: landing responses and keeping the layers current."""
