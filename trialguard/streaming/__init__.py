"""Structured Streaming jobs over the registry change feed."""
