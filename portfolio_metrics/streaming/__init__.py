"""Incremental intake of the snapshot and transaction feeds with Structured Streaming (``ingest``)."""
