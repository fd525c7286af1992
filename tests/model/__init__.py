"""Naive single-process reference implementation of the jobs. Shares no code with the library."""
