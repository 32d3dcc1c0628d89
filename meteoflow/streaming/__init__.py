"""Structured Streaming ingest of raw snapshot documents."""
