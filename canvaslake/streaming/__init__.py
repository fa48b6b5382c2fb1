"""Structured Streaming ingest and live aggregates of placements."""
