"""Streaming queries and their idempotent sinks."""
