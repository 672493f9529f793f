"""Structured Streaming jobs: file ingest and incrementally maintained
session and daily-activity tables."""
