"""Structured Streaming jobs over manually entered expenses."""
