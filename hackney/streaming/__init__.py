"""Structured Streaming jobs over trip message logs."""
