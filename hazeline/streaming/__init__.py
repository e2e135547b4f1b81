"""Structured Streaming jobs on the live sensor feed."""
