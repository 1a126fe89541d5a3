"""Readers and writers for files and in-memory rows. Schemas are explicit, never inferred."""
