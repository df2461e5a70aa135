"""Structured Streaming jobs: credit ingest, response parsing and landing monitors."""
