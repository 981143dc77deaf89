"""Structured Streaming jobs that keep datasets current as raw rows arrive."""
