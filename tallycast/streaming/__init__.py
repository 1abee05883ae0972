"""Structured Streaming jobs that incrementally maintain tables with the same results as the batch jobs."""
