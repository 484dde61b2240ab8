"""Structured Streaming versions of response ingest, warehouse load and lookup tracking."""
