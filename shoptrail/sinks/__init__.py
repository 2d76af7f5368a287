"""Sinks for job results. All writes are idempotent."""
