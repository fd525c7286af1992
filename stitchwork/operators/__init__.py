"""Transformations that take DataFrames and settings, with no hard-coded input tables."""
