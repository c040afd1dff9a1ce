"""Structured Streaming forms of the application's jobs."""
