"""Structured Streaming jobs on a stream of raw lines."""
