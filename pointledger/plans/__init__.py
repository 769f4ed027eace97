"""Batch jobs: each reads tables from a data directory, writes its outputs and returns a result."""
