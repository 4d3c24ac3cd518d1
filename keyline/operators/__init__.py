"""Keyed DataFrame operators: decode, compact, join, deduplicate, schedule."""
