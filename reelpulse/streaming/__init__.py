"""Structured Streaming jobs over relay lines and feed posts."""
