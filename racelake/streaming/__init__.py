"""Structured Streaming ingest of landed files and the cleaning stream."""
