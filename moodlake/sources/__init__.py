"""Batch and streaming readers for landed objects and tables."""
