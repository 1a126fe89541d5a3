"""Prepare DataFrames for writing: align to the table schema and repartition for its layout."""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import floor_to_hour, instant
from tallyhouse.parallelism import rebalance_by_key
from tallyhouse.tables.catalog import Table
from tallyhouse.tables.conversion import align_columns_to_schema
from tallyhouse.tables.layout import LOAD_ID, ZONE_TIME, Layout

IngestionTime = Column | datetime | None


def to_stored_rows(
    table: Table,
    df: DataFrame,
    *,
    columns: Sequence[str] | None = None,
    ingested_at: IngestionTime = None,
    load_id: str | None = None,
) -> DataFrame:
    """Project rows to the table's storage schema: declared columns, then layout columns."""
    layout = table.layout
    partitioning = table.layout.partitioning
    select_exprs = align_columns_to_schema(df, table.schema, columns)
    if layout.stamps_ingestion_time:
        if not isinstance(ingested_at, Column):
            ingested_at = instant(ingested_at or datetime.now(UTC))
        select_exprs.append(floor_to_hour(ingested_at).alias(ZONE_TIME))
    stored_df = df.select(*select_exprs)
    if partitioning:
        partition_expr = partitioning.partition_of(F.col(partitioning.stored_column))
        stored_df = stored_df.withColumn(
            partitioning.partition_field.name, partition_expr
        )
    if layout.by_load:
        stored_df = stored_df.withColumn(
            LOAD_ID, F.lit(uuid.uuid4().hex if load_id is None else load_id)
        )
    return stored_df


def apply_layout(stored_df: DataFrame, layout: Layout) -> DataFrame:
    """Repartition and sort per the layout so each partition gets a few evenly sized files."""
    partition_cols = (
        [layout.partitioning.partition_field.name] if layout.partitioning else []
    )
    if not layout.cluster_by:
        return (
            rebalance_by_key(stored_df, *partition_cols)
            if partition_cols
            else stored_df
        )
    sort_cols = [*(field.name for field in layout.partition_fields), *layout.cluster_by]
    # Using the input partition ID as the last range key lets a skewed key span adjacent files.
    return (
        stored_df.withColumn("_task", F.spark_partition_id())
        .repartitionByRange(*sort_cols, "_task")
        .drop("_task")
        .sortWithinPartitions(*sort_cols)
    )


def reapply_layout(stored_df: DataFrame, layout: Layout) -> DataFrame:
    """Recluster rows read from a table with the same layout.

    Unclustered layouts need no shuffle, because the source files are already partitioned.
    """
    return apply_layout(stored_df, layout) if layout.cluster_by else stored_df
