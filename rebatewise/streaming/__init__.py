"""Structured Streaming versions of the continuously maintained jobs."""
