"""Incremental ingest of landed payloads with Structured Streaming."""
