"""Readers for trip tables, dimensions and raw text layouts, and file sinks."""
