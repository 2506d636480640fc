"""Structured Streaming jobs: incremental file ingestion and order-message decoding."""
