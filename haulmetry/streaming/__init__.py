"""Structured Streaming jobs. Each takes its input streams, its sinks and a ``StreamRunner``."""
