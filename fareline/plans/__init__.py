"""Composed jobs: gold marts, layer refreshes and file ingestion."""
