"""Transformations of sample, entry and weight tables."""
