"""Structured Streaming versions of the attempt counters."""
