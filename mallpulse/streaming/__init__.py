"""Structured Streaming jobs: the real-time ad application and continuous action-log ingestion."""
