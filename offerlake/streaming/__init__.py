"""Structured Streaming ingest of payload files."""
