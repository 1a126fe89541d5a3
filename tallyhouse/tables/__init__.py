"""Typed Parquet tables in the Spark catalog, with their layout stored as a table property.

Concurrent readers are supported, but each table should have only one writer at a time.
"""
