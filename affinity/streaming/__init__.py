"""Structured Streaming jobs over the route log."""
