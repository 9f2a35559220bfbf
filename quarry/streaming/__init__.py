"""Structured Streaming jobs over a partitioned key/value message log."""
