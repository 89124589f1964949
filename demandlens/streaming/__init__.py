"""Structured Streaming jobs: demand kept current as exports and uploads arrive."""
