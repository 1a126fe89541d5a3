"""Strict parsing of single-line CSV records against an explicit, flat schema.

Spark's built-in CSV reader accepts stray quotes and numbers such as ``57.2F``, and only
recognises a header at the top of a file. Archives of concatenated files need stricter rules.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.functions.parsing import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    is_full_match,
    is_finite,
    is_unparseable,
    parse_value,
)
from tallyhouse.schemas import as_struct
from tallyhouse.sources.checked_lines import (
    LINE,
    CheckedLines,
    get_passthrough_columns,
    prevent_inlining,
    is_blank,
    format_type_error,
)
from tallyhouse.sources.text_files import read_lines

# A field is either double-quoted, with embedded quotes doubled, or has no quotes or commas.
ANY_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
# Types that Spark's reader parses correctly as long as the raw value matches the pattern.
TYPE_PATTERNS = {
    IntegerType(): INTEGER_PATTERN,
    LongType(): INTEGER_PATTERN,
    DoubleType(): NUMBER_PATTERN,
    BooleanType(): "(?i:true|false)",
}
CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "_corrupt"}


def read_csv_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> CheckedLines:
    """Read and validate the CSV files at a path, keeping each line's ``file_name``."""
    return check_csv_lines(read_lines(spark, path, with_file_name=True), schema)


def check_csv_lines(lines: DataFrame, schema: StructType | str) -> CheckedLines:
    """Parse and validate each ``line`` in schema field order, skipping blank lines and headers.

    Empty fields become null, booleans are case-insensitive, and whitespace is not trimmed.
    """
    schema = as_struct(schema)
    line, fields = F.col(LINE), F.col("_fields")
    fallback_fields = [field for field in schema if field.dataType not in TYPE_PATTERNS]
    reader_schema = StructType(
        [
            StructField(f.name, StringType()) if f in fallback_fields else f
            for f in schema
        ]
    ).add("_corrupt", StringType())
    parsed = F.when(
        is_full_match(line, ",".join(map(_build_field_pattern, schema))),
        F.from_csv(line, reader_schema.toDDL(), CSV_OPTIONS),
    )
    values = {name: fields[name] for name in schema.names}
    error = F.when(fields.isNull(), _find_format_error(line, schema))
    error = error.when(fields["_corrupt"].isNotNull(), "an integer is out of range")
    for field in (field for field in schema if field.dataType == DoubleType()):
        is_overflow = ~is_finite(fields[field.name])
        error = error.when(is_overflow, format_type_error(field.name, field.dataType))
    for field in fallback_fields:
        raw_value = F.nullif(fields[field.name], F.lit(""))
        value = values[field.name] = parse_value(raw_value, field.dataType)
        error = error.when(
            is_unparseable(raw_value, value),
            format_type_error(field.name, field.dataType),
        )
    return CheckedLines.of(
        lines.withColumn("_fields", prevent_inlining(parsed)),
        get_passthrough_columns(lines),
        skip=is_blank() | (line == ",".join(schema.names)),
        record=F.struct(*(value.alias(name) for name, value in values.items())),
        problem=error,
    )


def _build_field_pattern(field: StructField) -> str:
    pattern = TYPE_PATTERNS.get(field.dataType)
    return f'(?:"(?:{pattern})?"|(?:{pattern})?)' if pattern else ANY_FIELD_PATTERN


def _find_format_error(line: Column, schema: StructType) -> Column:
    """Return the error message for a malformed line. These checks only run on invalid lines."""
    wildcards = [ANY_FIELD_PATTERN] * len(schema)
    error = F.when(
        ~is_full_match(line, ",".join(wildcards)), f"not {len(schema)} CSV fields"
    )
    for position, field in enumerate(schema):
        pattern = ",".join(
            [
                *wildcards[:position],
                _build_field_pattern(field),
                *wildcards[position + 1 :],
            ]
        )
        error = error.when(
            ~is_full_match(line, pattern), format_type_error(field.name, field.dataType)
        )
    return error
