"""Batch reports, each a DataFrame plan over the landed tables."""
