"""Structured Streaming jobs that update tables from harvested mentions and lookup responses."""
