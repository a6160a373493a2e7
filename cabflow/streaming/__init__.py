"""Structured Streaming jobs: topic ingest, live reports and continuously updated rollups."""
