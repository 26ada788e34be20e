"""Structured Streaming jobs and daily incremental batch jobs."""
