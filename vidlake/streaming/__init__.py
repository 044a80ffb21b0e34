"""Structured Streaming jobs that ingest files and update reports incrementally."""
