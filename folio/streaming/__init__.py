"""Structured Streaming jobs: loading export files as they land."""
