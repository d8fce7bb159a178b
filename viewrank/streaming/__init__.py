"""Structured Streaming forms of the page-view jobs."""
