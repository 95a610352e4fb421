"""Structured Streaming jobs that update the warehouse layers with exactly-once semantics across restarts."""
