"""Incremental ingestion and continuously maintained tables."""
