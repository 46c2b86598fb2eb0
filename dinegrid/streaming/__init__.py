"""Structured Streaming forms of the jobs that consume call logs as they arrive."""
