"""Structured Streaming jobs: continuous ingest of submissions and running counts."""
