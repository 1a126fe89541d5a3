"""Helpers for explicit schemas."""

from pyspark.sql.types import StructType


def as_struct(schema: StructType | str) -> StructType:
    """Parse a DDL string like ``"name string, age bigint"``, or return a ``StructType`` as is."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def get_column_types(schema: StructType) -> list[tuple[str, str]]:
    """Return ordered ``(name, type)`` pairs, for comparing schemas while ignoring nullability."""
    return [(field.name, field.dataType.simpleString()) for field in schema]
