"""Structured Streaming jobs over webhook deliveries of PR activity."""
