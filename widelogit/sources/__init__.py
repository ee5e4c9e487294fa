"""Readers and writers for sample text, archives, loss files and typed tables."""
