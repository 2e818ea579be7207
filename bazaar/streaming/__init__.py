"""Structured Streaming jobs: broker messages to bronze, deduplication, time tolerance."""
