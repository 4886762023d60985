"""Incremental (Structured Streaming) versions of the billing ingest and live metrics."""
