"""Structured Streaming forms of the ingest, quality, dedup, upsert and monitoring jobs."""
