"""Column expressions for text, encodings, JSON, timestamps, type conversion and encryption."""
