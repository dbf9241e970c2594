"""Structured Streaming ingest, quarantine and running counters."""
