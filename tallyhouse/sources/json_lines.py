"""Read and write newline-delimited JSON with an explicit, possibly nested schema.

Spark's built-in JSON reader turns a quoted integer into null and ignores anything after the first
object on a line. This module reads every leaf as a string, parses it strictly, and requires
exactly one object per line.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.functions.parsing import is_unparseable, parse_value
from tallyhouse.schemas import as_struct
from tallyhouse.sources.checked_lines import (
    LINE,
    CheckedLines,
    get_passthrough_columns,
    prevent_inlining,
    is_blank,
    format_type_error,
)
from tallyhouse.sources.text_files import read_lines, write_lines

READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# JSON has no non-finite numbers, so the writer encodes them as these strings.
NON_FINITE_NUMBERS = ["NaN", "Infinity", "-Infinity"]
# Spark's parser accepts some non-ASCII characters as hexadecimal digits.
BAD_UNICODE_ESCAPE = r"(?<!\\)(?:\\\\)*+\\u(?!\p{XDigit}{4})"
INVALID_OBJECT_ERROR = "not one JSON object of the declared shape"


def read_json_lines(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    non_finite: bool = False,
) -> CheckedLines:
    """Read and validate the JSON files at a path, keeping each line's ``file_name``."""
    lines = read_lines(spark, path, with_file_name=True)
    return check_json_lines(lines, schema, non_finite=non_finite)


def check_json_lines(
    lines: DataFrame, schema: StructType | str, *, non_finite: bool = False
) -> CheckedLines:
    """Parse and validate each ``line`` as one object matching the schema, skipping blank lines.

    Values may be quoted or unquoted, and missing values become null. Field names are
    case-sensitive, and fields outside the schema are ignored. String fields accept any value,
    storing non-strings as JSON text. With ``non_finite``, a double may also be ``"NaN"`` or
    ``"Infinity"``, as written by ``write_json_lines``.
    """

    def parse_leaf(raw_value: Column, leaf_type: DataType) -> Column:
        value = parse_value(raw_value, leaf_type)
        if non_finite and isinstance(leaf_type, DoubleType | FloatType):
            return F.when(
                raw_value.isin(NON_FINITE_NUMBERS), raw_value.try_cast(leaf_type)
            ).otherwise(value)
        return value

    schema = as_struct(schema)
    raw_record = F.col("_texts")
    record = F.col("_record")
    return CheckedLines.of(
        _with_parsed_object(lines, _with_string_leaves(schema), "_texts").withColumn(
            "_record", prevent_inlining(_map_leaves(raw_record, schema, parse_leaf))
        ),
        get_passthrough_columns(lines),
        skip=is_blank(),
        record=record,
        problem=F.when(raw_record.isNull(), INVALID_OBJECT_ERROR).otherwise(
            _find_type_error(raw_record, record, schema)
        ),
    )


def to_json_line(df: DataFrame, *, quote_integers: bool = False) -> Column:
    """Encode each row as one JSON line, preserving nulls and microsecond timestamp precision.

    Quoting 64-bit integers avoids precision loss in consumers that parse all numbers as doubles.
    """

    def quote_integer(leaf: Column, leaf_type: DataType) -> Column:
        return leaf.cast("string") if isinstance(leaf_type, IntegralType) else leaf

    row = F.struct(*df.columns)
    return F.to_json(
        _map_leaves(row, df.schema, quote_integer) if quote_integers else row,
        WRITE_OPTIONS,
    )


def write_json_lines(
    df: DataFrame, folder: str, *, quote_integers: bool = False
) -> None:
    """Write one JSON object per row, overwriting any previous output in ``folder``."""
    write_lines(df, folder, to_json_line(df, quote_integers=quote_integers))


def _with_parsed_object(
    lines: DataFrame, schema: StructType, output_column: str
) -> DataFrame:
    """Add the parsed object as a column, which is null unless the line is exactly one object.

    The line is wrapped in a JSON array that ends with a sentinel. The sentinel is the second
    element only if the line is one complete value. Its key is random, so input cannot spoof it.
    """
    sentinel = f"seal_{secrets.token_hex(8)}"
    element_type = StructType([*schema, StructField(sentinel, BooleanType())])
    wrapper_schema = (
        StructType().add(sentinel, ArrayType(element_type)).add("corrupt", StringType())
    )
    wrapped_json = F.concat(
        F.lit(f'{{"{sentinel}":['), LINE, F.lit(f',{{"{sentinel}":true}}]}}')
    )
    first, second = (F.get(f"_parsed.{sentinel}", position) for position in range(2))
    has_invalid_escape = F.col(LINE).contains(r"\u") & F.col(LINE).rlike(
        BAD_UNICODE_ESCAPE
    )
    is_single_object = (
        second[sentinel] & F.isnull("_parsed.corrupt") & ~has_invalid_escape
    )
    parsed_df = lines.withColumn(
        "_parsed",
        prevent_inlining(F.from_json(wrapped_json, wrapper_schema, READ_OPTIONS)),
    )
    return parsed_df.withColumn(output_column, F.when(is_single_object, first))


def _with_string_leaves(data_type: DataType) -> DataType:
    match data_type:
        case StructType():
            return StructType(
                [
                    StructField(f.name, _with_string_leaves(f.dataType))
                    for f in data_type
                ]
            )
        case ArrayType():
            return ArrayType(_with_string_leaves(data_type.elementType))
    return StringType()


def _map_leaves(
    value: Column, data_type: DataType, func: Callable[[Column, DataType], Column]
) -> Column:
    """Apply ``func(leaf, declared_type)`` recursively, preserving null structs and arrays."""
    match data_type:
        case StructType():
            fields = (
                _map_leaves(value[field.name], field.dataType, func).alias(field.name)
                for field in data_type
            )
            return F.when(value.isNotNull(), F.struct(*fields))
        case ArrayType():
            return F.transform(
                value, lambda item: _map_leaves(item, data_type.elementType, func)
            )
    return func(value, data_type)


def _find_type_error(
    raw: Column, parsed: Column, data_type: DataType, path: str = ""
) -> Column:
    """Return an error message naming a leaf that failed to parse, or null if there is none."""
    match data_type:
        case StructType():
            errors = (
                _find_type_error(
                    raw[f.name], parsed[f.name], f.dataType, f"{path}.{f.name}"
                )
                for f in data_type
            )
            return F.coalesce(*errors)
        case ArrayType():
            return F.array_min(
                F.zip_with(
                    raw,
                    parsed,
                    lambda r, p: _find_type_error(r, p, data_type.elementType, path),
                )
            )
    return F.when(
        is_unparseable(raw, parsed),
        format_type_error(path.removeprefix("."), data_type),
    )
