"""Prebuilt jobs that run on a directory of quote tables.

Each job takes a Spark session and the data directory, and returns a DataFrame. Jobs that write
output use a new directory under ``spark.checkpoint.dir`` and never modify their input.
"""
