"""Stitchwork: turns messy, partial JSON events into typed, encrypted session rows on Spark."""

__version__ = "0.1.0"
