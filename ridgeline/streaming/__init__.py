"""Structured Streaming jobs for the trade ingest."""
