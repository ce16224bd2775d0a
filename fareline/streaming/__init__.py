"""Structured Streaming jobs: file loading, silver trips and running totals."""
