"""Structured Streaming jobs that keep latest values, feeds and counts current."""
