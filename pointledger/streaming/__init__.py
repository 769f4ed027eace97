"""Structured Streaming jobs that keep the data lake zones and published metrics up to date."""
