"""Strict parsing of strings into typed values.

Spark's casts are lenient: they trim whitespace and accept ``57.2F`` as a number, ``y`` as true and
``2024`` as a date. These parsers return null unless the whole string matches the type's format.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampType,
)

INTEGER_PATTERN = r"[+-]?+\d++"
NUMBER_PATTERN = r"[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+"
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
OFFSET_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the whole string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict ``YYYY-MM-DD`` format, for years 0001 to 9999."""
    return F.when(is_full_match(text, DATE_PATTERN), text).try_cast("date")


def parse_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` with optional fractional seconds and offset (default UTC).

    Also accepts ``T`` as the date-time separator and ignores leading and trailing spaces.
    """
    text = F.trim(text)
    datetime_pattern = f"{DATE_PATTERN}[ T]{TIME_PATTERN}"
    return (
        F.when(is_full_match(text, datetime_pattern + OFFSET_PATTERN), text)
        .when(is_full_match(text, datetime_pattern), F.concat(text, F.lit("Z")))
        .try_cast(TimestampType())
    )


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, returning null if it is invalid."""
    match data_type:
        case StringType():
            return text
        case BooleanType():
            return F.when(text == "true", True).when(text == "false", False)
        case IntegralType():
            return F.when(is_full_match(text, INTEGER_PATTERN), text).try_cast(
                data_type
            )
        case FractionalType():
            number = F.when(is_full_match(text, NUMBER_PATTERN), text).try_cast(
                data_type
            )
            return F.when(is_finite(number), number)
        case DateType():
            return parse_date(text)
        case TimestampType():
            return parse_timestamp(text)
    raise TypeError(f"Cannot read {data_type.simpleString()} from text")


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. Spark reads values that overflow their type as infinity."""
    return F.abs(number) < float("inf")


def is_unparseable(text: Column, parsed_value: Column) -> Column:
    """Check whether a non-null string was parsed to null."""
    return text.isNotNull() & parsed_value.isNull()
