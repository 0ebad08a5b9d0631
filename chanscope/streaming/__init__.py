"""Structured Streaming jobs over the landing tables (read as file streams)."""
