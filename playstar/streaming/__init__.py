"""Structured Streaming jobs over arriving event-log files."""
