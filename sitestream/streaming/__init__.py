"""Structured Streaming jobs: the topic-to-table ingest and stateful views of it."""
