"""Structured Streaming jobs over the lap feed."""
