"""Structured Streaming jobs: review export ingestion, running counts, and listing change merging."""
