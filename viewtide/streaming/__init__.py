"""Arrival-driven processing of dump files with Structured Streaming."""
