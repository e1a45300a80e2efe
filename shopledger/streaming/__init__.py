"""Structured Streaming jobs that keep current tables and board figures up to date."""
