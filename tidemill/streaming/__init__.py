"""Structured Streaming ingest: extract files and captured change events."""
