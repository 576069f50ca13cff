"""Structured Streaming ingest and live views, resumable from their checkpoints."""
