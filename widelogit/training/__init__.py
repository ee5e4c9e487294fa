"""Iterative algorithms that keep both the data and the model as distributed tables."""
