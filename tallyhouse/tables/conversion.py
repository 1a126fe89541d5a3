"""Cast and align incoming DataFrames to a table's declared schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.functions.parsing import is_unparseable, parse_value
from tallyhouse.tables.errors import SchemaMismatchError


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to the types declared in ``schema``; uncastable values become null.

    Writes are strict, so call this first to keep rows that contain invalid values. Columns that
    are not in the schema pass through unchanged.
    """
    return df.withColumns(
        {f.name: _cast_field(df, f) for f in _find_mismatched_fields(df, schema)}
    )


def find_uncastable_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """Return the original rows in which ``cast_to_schema`` would replace a value with null."""
    has_cast_failure = F.lit(False)
    for field in _find_mismatched_fields(df, schema):
        has_cast_failure |= is_unparseable(df[field.name], _cast_field(df, field))
    return df.filter(has_cast_failure)


def align_columns_to_schema(
    df: DataFrame, schema: StructType, columns: Sequence[str] | None = None
) -> list[Column]:
    """Return column expressions in schema order, resolved by name against ``df``.

    If ``columns`` is given, unlisted columns are null. An uncastable value fails the job.
    """
    selected_cols = schema.names if columns is None else list(columns)
    if unknown_cols := [name for name in selected_cols if name not in schema.names]:
        raise SchemaMismatchError(f"The table has no columns {unknown_cols}")
    if missing_cols := [name for name in selected_cols if name not in df.columns]:
        raise SchemaMismatchError(f"The rows have no columns {missing_cols}")
    exprs = {name: df[name] for name in selected_cols}
    for field in _find_mismatched_fields(df.select(*selected_cols), schema):
        source_col = df[field.name]
        cast_col = _cast_field(df, field)
        error_prefix = F.lit(f"{field.name} is not a {field.dataType.simpleString()}: ")
        error_expr = F.raise_error(F.concat(error_prefix, source_col.cast("string")))
        exprs[field.name] = F.when(
            is_unparseable(source_col, cast_col), error_expr
        ).otherwise(cast_col)
    return [
        exprs.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in schema
    ]


def _find_mismatched_fields(df: DataFrame, schema: StructType) -> list[StructField]:
    """Return the schema fields that exist in ``df`` with a different data type."""
    source_types = dict(df.dtypes)
    return [
        f
        for f in schema
        if f.name in source_types and source_types[f.name] != f.dataType.simpleString()
    ]


def _cast_field(df: DataFrame, field: StructField) -> Column:
    return _cast_value(df[field.name], df.schema[field.name].dataType, field.dataType)


def _cast_value(
    source_col: Column, source_type: DataType, target_type: DataType
) -> Column:
    if isinstance(target_type, (StructType, ArrayType, MapType)):
        # A cast would match struct fields by position and could silently lose data.
        raise SchemaMismatchError(
            f"Expected {target_type.simpleString()}, got {source_type.simpleString()}"
        )
    if isinstance(source_type, StringType):
        return parse_value(source_col, target_type)
    cast_col = source_col.try_cast(target_type)
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        return F.when(cast_col == source_col, cast_col)
    return cast_col
