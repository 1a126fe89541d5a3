"""Shared result type for validating JSON or CSV lines against an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

LINE = "line"
RECORD = "record"
PROBLEM = "problem"


@dataclass(frozen=True)
class CheckedLines:
    """Validation results with one row per line, including passthrough columns such as file name.

    Valid lines have a typed ``record``. Invalid lines have an error message in ``problem`` and
    the raw text in ``line``. All three columns are null for skipped lines.
    """

    rows: DataFrame

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        passthrough_columns: list[str],
        skip: Column,
        record: Column,
        problem: Column,
    ) -> "CheckedLines":
        """Build the result, keeping raw text only for invalid lines so it is cheap to cache."""
        is_invalid = F.col(PROBLEM).isNotNull()
        return cls(
            lines.withColumn(PROBLEM, F.when(~skip, problem)).select(
                *passthrough_columns,
                F.when(is_invalid, F.col(LINE)).alias(LINE),
                F.when(~is_invalid & ~skip, record).alias(RECORD),
                PROBLEM,
            )
        )

    @property
    def valid(self) -> DataFrame:
        """Valid records, with non-conflicting passthrough columns followed by the schema fields."""
        schema_columns = self.rows.schema[RECORD].dataType.names
        passthrough_columns = [
            name
            for name in get_passthrough_columns(self.rows)
            if name not in schema_columns
        ]
        return self.rows.filter(F.col(RECORD).isNotNull()).select(
            *passthrough_columns, f"{RECORD}.*"
        )

    @property
    def bad(self) -> DataFrame:
        """Invalid lines, with their passthrough columns, ``line`` and ``problem``."""
        return self.rows.filter(F.col(PROBLEM).isNotNull()).drop(RECORD)


def get_passthrough_columns(lines: DataFrame) -> list[str]:
    """Return the columns that pass through validation unchanged."""
    return [name for name in lines.columns if name not in (LINE, RECORD, PROBLEM)]


def is_blank() -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(LINE) == ""


def format_type_error(field_name: str, data_type: DataType) -> str:
    """Return the error message for a field that does not match its declared type."""
    return f"{field_name} is not a {data_type.simpleString()}"


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expression so the optimizer cannot inline it into downstream filters."""
    return F.explode(F.array(expr))
