"""Structured Streaming jobs that keep the landed tables current as deliveries arrive."""
