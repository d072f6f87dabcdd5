"""Structured Streaming jobs: sales ingest with daily revenue, and API landing."""
