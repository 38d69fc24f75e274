"""Structured Streaming versions of the pipeline: silver, deduplication, running
reports, landing ingestion and continuous star loads, each resumable from its
checkpoint."""
