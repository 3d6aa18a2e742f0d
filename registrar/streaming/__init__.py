"""Structured Streaming jobs: rolling counts, running means, deduplication, continuous loads."""
