"""Streaming ingestion of the scores feed."""
