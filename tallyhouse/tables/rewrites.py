"""Copy-on-write upserts and compaction that never risk losing existing rows.

Plain Parquet has no MERGE, so changed partitions are written to a new version alongside the old
ones, and their locations are then updated in the catalog.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import semi_join
from tallyhouse.operators.keyed import latest_per_key
from tallyhouse.tables.arrangement import apply_layout, to_stored_rows
from tallyhouse.tables.catalog import Table
from tallyhouse.tables.errors import TableError
from tallyhouse.tables.filters import Filter
from tallyhouse.tables.reads import (
    collect_partition_values,
    read_partitions,
    read_table,
)
from tallyhouse.tables.versions import Version
from tallyhouse.workspace import Workspace


def upsert_latest(
    table: Table, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> None:
    """Upsert rows, keeping the existing or incoming row with the greatest ``order_by`` per key.

    Upserts are order-independent and idempotent, even after an interrupted attempt. The input is
    read once. Only partitions with a new key or a more recent row are rewritten, so rerunning a
    completed upsert rewrites nothing.
    """
    with Workspace(table.spark, "merge") as workspace:
        deduped_df = workspace.materialize(
            latest_per_key(to_stored_rows(table, df), keys, order_by)
        )
        upsert_deduplicated(table, deduped_df, keys, order_by)


def upsert_deduplicated(
    table: Table, deduped_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> None:
    """Like ``upsert_latest``, for input that is already deduplicated by key and cheap to reread."""
    _require_derived_partitions(table)
    if table.layout.partitioning.column not in keys:
        raise TableError(f"{table.name} is not partitioned by one of {keys}")
    incoming_df = to_stored_rows(table, deduped_df).withColumn(
        "_is_stored", F.lit(False)
    )

    def merge_incoming(existing_df: DataFrame) -> DataFrame:
        combined_df = existing_df.withColumn("_is_stored", F.lit(True)).unionByName(
            incoming_df
        )
        return latest_per_key(combined_df, keys, [*order_by, "_is_stored"])

    if not table.partitions():
        _write_version(table, incoming_df).replace_partitions()
        return
    candidate_df = read_partitions(table, collect_partition_values(table, incoming_df))
    matched_df = semi_join(candidate_df, incoming_df.select(*keys))
    if changed_partitions := collect_partition_values(
        table, merge_incoming(matched_df).filter(~F.col("_is_stored"))
    ):
        merged_df = merge_incoming(read_partitions(table, changed_partitions))
        in_changed_partition = table.layout.partitioning.partitions_among(
            changed_partitions
        )
        _write_version(
            table, merged_df.filter(in_changed_partition)
        ).replace_partitions()


def compact(table: Table, filters: Mapping[str, Filter] | None = None) -> None:
    """Rewrite the partitions containing rows that match the filters, as if by a single insert.

    Every insert adds new files, so small files accumulate and their clustering ranges overlap.
    An unpartitioned table is rewritten in full.
    """
    if not table.partition_columns:
        _write_version(table, table.scan()).replace_everything()
        return
    _require_derived_partitions(table)
    if partitions := collect_partition_values(table, read_table(table, filters)):
        _write_version(table, read_partitions(table, partitions)).replace_partitions()


def _require_derived_partitions(table: Table) -> None:
    if not table.layout.partitioning or table.layout.by_load:
        raise TableError(
            f"The partitions of {table.name} do not follow from the rows alone"
        )


def _write_version(table: Table, df: DataFrame) -> Version:
    return Version.write(
        table, apply_layout(df.select(*table.stored_columns), table.layout)
    )
