"""Structured Streaming ingest of arriving requests."""
