"""Structured Streaming jobs: continuous ingestion and matching of deliveries."""
