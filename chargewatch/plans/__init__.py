"""Composed audit jobs."""
