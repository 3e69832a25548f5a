"""Structured Streaming jobs over the incident feed."""
