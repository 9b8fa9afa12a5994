"""Structured Streaming jobs over landed rate-service responses."""
