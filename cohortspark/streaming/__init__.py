"""Incremental table maintenance with Structured Streaming."""
