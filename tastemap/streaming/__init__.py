"""Structured Streaming versions of the upserts, the upload ingest and the scoring."""
