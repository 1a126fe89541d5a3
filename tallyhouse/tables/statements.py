"""Run user-supplied SQL with bound parameters."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from tallyhouse.functions.times import epoch_micros
from tallyhouse.tables.catalog import Table, find_table, quoted
from tallyhouse.tables.errors import PartitionFilterRequiredError
from tallyhouse.tables.filters import Bounds
from tallyhouse.tables.layout import DEFAULT_LAYOUT, Layout
from tallyhouse.tables.reads import read_by_ingestion_time
from tallyhouse.tables.writes import save_as_table

Value = str | bytes | bool | int | float | Decimal | date | datetime | None


@dataclass(frozen=True)
class TypedParameter:
    """A parameter whose SQL type cannot be inferred from its Python value, such as a null."""

    value: Value
    sql_type: str


Parameter = Value | TypedParameter

# SQL tokens in which "?" and ":" are not markers: strings, quoted identifiers, comments and casts.
SKIPPED_TOKEN_PATTERNS = (
    r"\b[rR]'[^']*'",
    r'\b[rR]"[^"]*"',
    r"'(?:[^'\\]|\\.)*'",
    r'"(?:[^"\\]|\\.)*"',
    r"`[^`]*`",
    r"--[^\n]*",
    r"/\*.*?\*/",
    r"::",
)
MARKER_PATTERN = re.compile(
    "|".join([*SKIPPED_TOKEN_PATTERNS, r"\?", r":(?P<name>\w+)"]), re.DOTALL
)
BRACE_PATTERN = re.compile(
    "|".join([*SKIPPED_TOKEN_PATTERNS, r"\{(?P<name>\w+)\}", "[{}]"]), re.DOTALL
)
SCANNED_TABLE_PATTERN = re.compile(r"\bRelation (\w+(?:\.\w+)+)\[")


def run_query(
    spark: SparkSession,
    query: str,
    parameters: Mapping[str, Parameter] | Sequence[Parameter] = (),
    *,
    inputs: Mapping[str, DataFrame] | None = None,
    destination: str | None = None,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Run Spark SQL with named (``:tag``) or positional (``?``) parameters.

    Each value is bound as a typed literal, which prevents SQL injection.
    The query can read each of the ``inputs`` as ``{name}``, and any catalog table that does not
    require a partition filter. With a ``destination``, the result is saved as that table and
    read back from it; columns that the query leaves unnamed are then called ``column_N``.
    """
    if isinstance(parameters, list | tuple):
        parameters = {
            _format_positional_name(position): value
            for position, value in enumerate(parameters, 1)
        }
    if not isinstance(parameters, Mapping):
        raise TypeError("Parameters must be a mapping or a list of values")
    bind_values = {name: _to_bind_value(value) for name, value in parameters.items()}
    inputs = inputs or {}
    sql = _escape_braces(_rewrite_markers(query, parameters), inputs)
    _reject_unfiltered_reads(spark, sql, bind_values, inputs)
    result_df = spark.sql(sql, bind_values, **inputs)
    if not destination:
        return result_df
    column_names = (
        (
            name
            if _is_explicit_column_name(name, query, bind_values.values())
            else f"column_{position}"
        )
        for position, name in enumerate(result_df.columns, 1)
    )
    return save_as_table(result_df.toDF(*column_names), destination, layout).rows()


def run_filtered_query(
    table: Table,
    query: str,
    parameters: Mapping[str, Parameter] | Sequence[Parameter] = (),
    *,
    partition_filter: Bounds = Bounds(),
    zone_filter: Bounds = Bounds(),
    destination: str | None = None,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Run a query, as ``run_query`` does, on a table that is partitioned by ingestion hour.

    Within the query, the unqualified table name resolves to the rows that match both filters (see
    ``read_by_ingestion_time``), with their partition time exposed as ``pt``.
    """
    filtered_df = read_by_ingestion_time(table, partition_filter, zone_filter)
    alias = quoted(table.name.rpartition(".")[2])
    body = query.strip().removesuffix(";")
    return run_query(
        table.spark,
        f"WITH {alias} AS (TABLE {{filtered}}) (\n{body}\n)",
        parameters,
        inputs={"filtered": filtered_df.drop(*table.partition_columns)},
        destination=destination,
        layout=Layout(cluster_by=cluster_by),
    )


def _reject_unfiltered_reads(
    spark: SparkSession,
    sql: str,
    bind_values: Mapping[str, Value],
    inputs: Mapping[str, DataFrame],
) -> None:
    """Raise if the query plan directly scans a table that requires a partition filter.

    Inputs are replaced with empty DataFrames, so the plan shows only tables the SQL itself reads.
    """
    empty_inputs = {
        name: spark.createDataFrame([], df.schema) for name, df in inputs.items()
    }
    ((plan,),) = spark.sql(
        f"EXPLAIN EXTENDED {sql}", bind_values, **empty_inputs
    ).collect()
    for name in set(SCANNED_TABLE_PATTERN.findall(plan)):
        if (table := find_table(spark, name)) and table.layout.require_filter:
            raise PartitionFilterRequiredError(
                f"A query on {name} needs a partition filter"
            )


def _escape_braces(query: str, inputs: Mapping[str, DataFrame]) -> str:
    """Escape all braces for Python's formatter, except those of input placeholders."""

    def escape(match: re.Match) -> str:
        return (
            match[0]
            if match["name"] in inputs
            else re.sub("[{}]", r"\g<0>\g<0>", match[0])
        )

    return BRACE_PATTERN.sub(escape, query) if inputs else query


def _is_explicit_column_name(name: str, query: str, values: Iterable[Value]) -> bool:
    """Return whether a column name is explicit rather than generated by Spark from bound values."""
    if re.search(rf"(?<![\w:]){re.escape(name)}(?!\w)", query) and not name.isdigit():
        return True
    return name.isidentifier() and name.lower() not in {
        "null",
        *(str(v).lower() for v in values),
    }


def _rewrite_markers(query: str, parameters: Mapping[str, Parameter]) -> str:
    """Rewrite parameter markers, never their values, to work around three Spark 4.1 binding bugs.

    Spark misorders five or more positional values, so they are converted to named parameters. It
    parses a minus sign followed by a negative value as a comment, so markers are padded with
    spaces. It converts timestamps via session local time, which is ambiguous when daylight saving
    time ends, so they are bound as epoch microseconds.
    """
    positions = count(1)

    def rewrite_marker(match: re.Match) -> str:
        name = (
            _format_positional_name(next(positions))
            if match[0] == "?"
            else match["name"]
        )
        return (
            f" {_format_marker(name, parameters[name])} "
            if name in parameters
            else match[0]
        )

    return MARKER_PATTERN.sub(rewrite_marker, query)


def _format_marker(name: str, parameter: Parameter) -> str:
    if isinstance(parameter, TypedParameter):
        sql_type = DataType.fromDDL(parameter.sql_type).simpleString()
        return f"CAST({_format_marker(name, parameter.value)} AS {sql_type})"
    return (
        f"timestamp_micros(:{name})" if isinstance(parameter, datetime) else f":{name}"
    )


def _format_positional_name(position: int) -> str:
    return f"position_{position}"


def _to_bind_value(parameter: Parameter) -> Value:
    value = parameter.value if isinstance(parameter, TypedParameter) else parameter
    if not isinstance(value, Value):
        raise TypeError(f"{value!r} is not a scalar value")
    return epoch_micros(value) if isinstance(value, datetime) else value
