"""Structured Streaming jobs: curation, log routing and stateful aggregates."""
