"""Structured Streaming jobs that keep running aggregates current."""
