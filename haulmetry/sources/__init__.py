"""Data sources and sinks: datasets, topics, tables, CSV folders and shared scratch storage."""
