"""Whole jobs: batch ingestion, warehouse storage, incremental loads, and the query catalog."""
