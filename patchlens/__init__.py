"""Spark-native analytics for live-patching benchmark telemetry.

The package turns raw run telemetry (request traces, marker logs, patch
runtime logs, patch objects, profiler and build artifacts) into the tables
and figure data that show what patching a running database cost.
"""

__version__ = "0.1.0"
