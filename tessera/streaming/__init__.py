"""Micro-batch ingest of the tweet delivery log with Structured Streaming."""
