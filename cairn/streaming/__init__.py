"""Structured Streaming jobs: landing feed files, validating, and running aggregates with state."""
