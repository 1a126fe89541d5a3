"""Many-to-one joins that handle skewed join keys."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tallyhouse.operators.skew import BusyKeys
from tallyhouse.parallelism import partitions_for, get_shuffle_partitions
from tallyhouse.workspace import Workspace, generate_unique_name

BROADCAST_BYTES = 48 * 1024 * 1024
# Per-row overhead of a broadcast hash table.
BYTES_PER_ENTRY = 32


@dataclass(frozen=True)
class ShardedRows:
    """The large side of a many-to-one join, with its hot keys salted across shards.

    Adaptive query execution splits a skewed join only if both sides come straight from a shuffle
    and no later step needs the join's partitioning. Salting works in every plan, and hot keys are
    detected only once for rows that are joined repeatedly.
    """

    rows: DataFrame
    busy: BusyKeys
    buckets: int | None = None

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> "ShardedRows":
        """Detect the hot keys in a column and distribute their rows across shards."""
        hot_keys = BusyKeys.of(rows, key)
        return cls(hot_keys.deal_out(rows), hot_keys)

    def stored(self, workspace: Workspace) -> "ShardedRows":
        """Return a copy backed by a bucketed table, which joins can read without a shuffle."""
        table_name = workspace.table(generate_unique_name("sharded"))
        n_buckets = partitions_for(self.rows)
        writer = self.rows.repartition(n_buckets, *self.busy.sharded_key).write.format(
            "parquet"
        )
        writer.bucketBy(n_buckets, self.busy.sharded_key).saveAsTable(table_name)
        return replace(self, rows=workspace.spark.table(table_name), buckets=n_buckets)

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner, left or anti join with ``lookup_df``, whose join keys must be unique."""
        lookup_df = self.busy.replicate(lookup_df)
        if self.buckets not in (None, get_shuffle_partitions(lookup_df.sparkSession)):
            # Otherwise Spark would reshuffle the buckets to match the lookup's finer partitioning.
            lookup_df = lookup_df.repartition(self.buckets, *self.busy.sharded_key)
        return self.rows.join(lookup_df, self.busy.sharded_key, how).drop("_shard")


def look_up(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with unique join keys, salting hot keys to handle skew."""
    return ShardedRows.of(rows, key).join(lookup_df, how)


def lookup_with_auto_broadcast(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Like ``look_up``, but use a broadcast join if ``lookup_df`` is small enough.

    The size check adds a scan of ``lookup_df``, so it should be materialized or cheap to compute.
    """
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), key, how)
    return look_up(rows, lookup_df, key, how)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated in-memory size is within ``BROADCAST_BYTES``. Scans all rows."""
    row_bytes = _estimate_size_bytes(F.struct("*"), rows.schema) + BYTES_PER_ENTRY
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def semi_join(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Run a null-safe left semi join on all columns of ``wanted``.

    ``wanted`` is scanned to estimate its size, so it should be materialized. If it is small, it is
    broadcast to avoid shuffling ``rows``.
    """
    # Wrapping the columns in a struct makes the comparison null-safe.
    join_key = F.struct(*wanted.columns).alias("_key")
    keyed_df = rows.select("*", join_key)
    keys_df = wanted.select(join_key)
    if fits_broadcast(keys_df):
        return keyed_df.join(F.broadcast(keys_df), "_key", "left_semi").drop("_key")
    return look_up(keyed_df, keys_df.distinct(), "_key").drop("_key")


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    word_size = F.lit(8).cast("bigint")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            word_size,
        )
    if isinstance(kind, ArrayType):
        sizes = F.transform(
            value, lambda item: _estimate_size_bytes(item, kind.elementType)
        )
        return word_size + F.zeroifnull(
            F.aggregate(sizes, word_size, lambda acc, size: acc + size)
        )
    if isinstance(kind, StringType | BinaryType):
        return word_size + F.zeroifnull(F.octet_length(value))
    return word_size
