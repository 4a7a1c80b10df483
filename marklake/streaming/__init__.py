"""Structured Streaming jobs: incremental filing counts and continuous extract ingest."""
