"""Structured Streaming jobs over the event topic: ingest, running counts, metric refresh."""
