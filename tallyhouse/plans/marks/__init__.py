"""Aggregation, splitting and clustering of student marks."""
