"""Structured Streaming jobs: continuous ingest and live fixture state."""
