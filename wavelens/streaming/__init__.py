"""Structured Streaming jobs: running tallies, event-time windows, incremental ingest."""
