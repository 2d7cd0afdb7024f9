"""Structured Streaming jobs over the trade feed."""
