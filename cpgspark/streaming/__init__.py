"""Structured Streaming jobs: build sources continuously, ingest topics."""
