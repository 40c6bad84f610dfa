"""Readers for the raw telemetry tables and the raw files they image."""
