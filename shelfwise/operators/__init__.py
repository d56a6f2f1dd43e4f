"""Reusable DataFrame operators: keyed dedup, ranking, sketches."""
