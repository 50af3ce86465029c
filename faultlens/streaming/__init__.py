"""Structured Streaming versions of the failure and user jobs."""
