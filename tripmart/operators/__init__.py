"""Reusable DataFrame transformations and distributed algorithms. None reads a source directly."""
