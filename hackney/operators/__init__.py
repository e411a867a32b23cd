"""Reusable DataFrame building blocks: rules, joins, rankings, scans, windows, k-means steps."""
