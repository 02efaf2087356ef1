"""Structured Streaming jobs. Each class processes a live stream; each function backfills a table."""
