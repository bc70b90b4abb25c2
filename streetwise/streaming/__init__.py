"""Structured Streaming jobs: register ingestion, continuous geocoding, event-time counts."""
