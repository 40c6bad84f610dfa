"""Structured Streaming jobs: continuous request ingest and slot counts."""
