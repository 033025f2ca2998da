"""Structured Streaming jobs: incremental ingestion, enrichment and stateful reports."""
