"""Streaming ingestion and continuously maintained summaries of the feed."""
