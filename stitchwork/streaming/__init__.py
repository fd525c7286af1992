"""Structured Streaming jobs that can be stopped, resumed and drained."""
