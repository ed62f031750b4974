"""Reusable column expressions: the line format and the hour axis."""
