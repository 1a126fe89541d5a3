"""Create and load people tables.

Input ``people`` DataFrames have ``name``, ``age``, ``dob`` (a string) and ``received_at`` (the
ingestion time). A ``dob`` that is not a valid ``YYYY-MM-DD`` date is stored as null.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import instant
from tallyhouse.parallelism import run_concurrently
from tallyhouse.streaming.sinks import StreamConfig, append_to_table
from tallyhouse.tables.catalog import Table, create_table
from tallyhouse.tables.conversion import cast_to_schema, find_uncastable_rows
from tallyhouse.tables.layout import (
    DEFAULT_LAYOUT,
    Hours,
    IngestionHours,
    IntegerRanges,
    Layout,
)
from tallyhouse.tables.writes import append_rows, replace_partitions, overwrite_rows

PEOPLE_COLUMNS = "name string, age bigint, dob date"
INGESTION_TIME_COLUMN = "received_at"
CLUSTER_COLUMNS = ("age", "dob")

BY_INGESTION_HOUR = Layout(IngestionHours(), require_filter=True)
BY_INGESTION_HOUR_AND_BATCH = replace(BY_INGESTION_HOUR, by_load=True)
BY_INGESTION_HOUR_CLUSTERED = replace(BY_INGESTION_HOUR, cluster_by=CLUSTER_COLUMNS)
BY_AGE_RANGE = Layout(IntegerRanges("age", start=0, end=100, width=10))
CLUSTERED = Layout(cluster_by=CLUSTER_COLUMNS)


def create_people_table(
    spark: SparkSession, name: str, layout: Layout = DEFAULT_LAYOUT
) -> Table:
    """Return a people table with the given layout, creating it if it does not exist."""
    return create_table(spark, name, PEOPLE_COLUMNS, layout)


def create_hourly_people_table(
    spark: SparkSession, name: str, time_column: str
) -> Table:
    """Create a people table partitioned hourly on an additional ``time_column`` timestamp."""
    layout = Layout(Hours(time_column), require_filter=True)
    return create_table(
        spark, name, f"{time_column} timestamp, {PEOPLE_COLUMNS}", layout
    )


def insert_people(
    table: Table, people: DataFrame, columns: Sequence[str] | None = None
) -> None:
    """Append ``people`` to a table, writing only ``columns`` if specified."""
    append_rows(
        table,
        cast_to_schema(people, table.schema),
        columns=columns,
        ingested_at=F.col(INGESTION_TIME_COLUMN),
    )


def overwrite_people(table: Table, people: DataFrame) -> None:
    """Overwrite the entire table with ``people``."""
    overwrite_rows(
        table,
        cast_to_schema(people, table.schema),
        ingested_at=F.col(INGESTION_TIME_COLUMN),
    )


def ingest_people(table: Table, people: DataFrame) -> Table:
    """Append ``people`` to a table and return its error table, ``<table name>_unreadable``.

    Raw rows with an unparseable ``dob`` are also appended to the error table.
    """
    error_table = create_table(table.spark, f"{table.name}_unreadable", people.schema)
    run_concurrently(
        table.spark,
        lambda: insert_people(table, people),
        lambda: append_rows(error_table, find_uncastable_rows(people, table.schema)),
    )
    return error_table


def reload_day(table: Table, people: DataFrame, day: date) -> None:
    """Overwrite one UTC day's hourly partitions from the raw rows, dropping exact duplicates."""
    start = datetime.combine(day, time(), UTC)
    in_day = (F.col(INGESTION_TIME_COLUMN) >= instant(start)) & (
        F.col(INGESTION_TIME_COLUMN) < instant(start + timedelta(days=1))
    )
    deduplicated_df = people.filter(in_day).distinct()
    replace_partitions(
        table,
        cast_to_schema(deduplicated_df, table.schema),
        ingested_at=F.col(INGESTION_TIME_COLUMN),
    )


def start_hourly_load(
    people: DataFrame, table: Table, config: StreamConfig
) -> StreamingQuery:
    """Append a stream of people to a table with the ``BY_INGESTION_HOUR_AND_BATCH`` layout."""
    return append_to_table(
        cast_to_schema(people, table.schema),
        table,
        config,
        F.col(INGESTION_TIME_COLUMN),
    )
