"""Partitioned and clustered people tables, with queries by time and age."""
