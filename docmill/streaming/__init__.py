"""Structured Streaming jobs: listing ingest and reply monitoring."""
