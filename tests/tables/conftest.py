from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources.memory import from_rows
from tallyhouse.tables.catalog import create_table
from tallyhouse.tables.layout import DEFAULT_LAYOUT, IngestionHours, Layout
from tallyhouse.tables.writes import append_rows
from tests.helpers import at


@pytest.fixture
def table_of(spark, workspace):
    """Return a factory that creates a table and appends the given rows."""

    def make_table(rows, schema="n bigint", layout=DEFAULT_LAYOUT, name="things"):
        table = create_table(spark, workspace.table(name), schema, layout)
        if rows:
            append_rows(table, from_rows(spark, rows, schema))
        return table

    return make_table


@pytest.fixture
def hourly(spark, table_of):
    """Return a table partitioned by ingestion hour that requires a partition filter.

    Rows 0 to 4 are ingested hourly from 23:30 UTC, spanning the end of European DST.
    """
    table = table_of(
        [], layout=Layout(IngestionHours(), require_filter=True), name="hourly"
    )
    rows = [(n, at("2024-10-26 23:30Z") + timedelta(hours=n)) for n in range(5)]
    append_rows(
        table, from_rows(spark, rows, "n bigint, at timestamp"), ingested_at=F.col("at")
    )
    return table
