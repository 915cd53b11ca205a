"""Structured Streaming jobs over the change envelope."""
