"""Readers of raw feeds and curated tables, and the curated-table sink."""
