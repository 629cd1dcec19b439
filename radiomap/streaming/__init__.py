"""Structured Streaming jobs: uplink ingest, live grids and topic routing."""
