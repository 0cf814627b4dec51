"""Ingest bars from the quote vendor into the staging and analytics tables."""
