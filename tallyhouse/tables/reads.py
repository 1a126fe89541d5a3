"""Read tables with column filters, pruning partitions that cannot match."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import HOUR
from tallyhouse.tables.catalog import Table, open_table
from tallyhouse.tables.errors import PartitionFilterRequiredError, TableError
from tallyhouse.tables.filters import Bounds, Filter
from tallyhouse.tables.layout import ZONE_TIME


def read_table(table: Table, filters: Mapping[str, Filter] | None = None) -> DataFrame:
    """Return the rows that match all the given column filters.

    If a required partition filter is missing, the read is rejected before any data is scanned.
    Plain ``spark.table`` and ``spark.sql`` do not enforce this requirement.
    """
    filters = {
        name: filter_
        for name, filter_ in (filters or {}).items()
        if not filter_.is_empty
    }
    partitioning = table.layout.partitioning
    if table.layout.require_filter and partitioning.column not in filters:
        raise PartitionFilterRequiredError(
            f"A read of {table.name} needs a filter on {partitioning.column}"
        )
    df = table.scan()
    for name, filter_ in filters.items():
        df = df.filter(filter_.condition(F.col(name)))
        if partitioning and name in (partitioning.column, partitioning.stored_column):
            df = df.filter(partitioning.partitions_for(filter_))
    return df


def read_by_ingestion_time(
    table: Table,
    partition_filter: Bounds = Bounds(),
    zone_filter: Bounds = Bounds(),
    zone_offset: timedelta = HOUR,
) -> DataFrame:
    """Read a table partitioned by ingestion hour, filtering on partition time and zone time.

    ``zone_filter`` applies to the zone time plus the fixed ``zone_offset``. The bounds are shifted
    instead of the column to allow predicate pushdown. To account for daylight saving time, pass
    ``WallClockBounds`` as the partition filter instead.
    """
    if not table.layout.stamps_ingestion_time:
        raise TableError(f"{table.name} is not partitioned by ingestion hour")
    return read_table(
        table,
        {
            table.layout.partitioning.column: partition_filter,
            ZONE_TIME: zone_filter.shifted(-zone_offset),
        },
    )


def collect_partition_values(table: Table, stored_df: DataFrame) -> list:
    """Collect the distinct partition values. The result is no larger than the catalog must hold."""
    partitions_df = stored_df.select(
        table.layout.partitioning.partition_field.name
    ).distinct()
    return [value for (value,) in partitions_df.collect()]


def read_partitions(table: Table, partitions: Sequence) -> DataFrame:
    """Read all rows in the given partitions, as returned by ``collect_partition_values``."""
    return table.scan().filter(table.layout.partitioning.partitions_among(partitions))


def preview_table(spark: SparkSession, name: str, limit: int = 10) -> DataFrame:
    """Return up to ``limit`` arbitrary rows, with ``row_no`` and the table's ``n_table_rows``."""
    df = open_table(spark, name).rows()
    row_no = F.row_number().over(Window.orderBy(F.monotonically_increasing_id()))
    return df.limit(limit).select(
        row_no.alias("row_no"),
        "*",
        F.lit(df.count()).cast("long").alias("n_table_rows"),
    )
