"""Assign records to weighted shards using rendezvous hashing.

Each key is scored against every shard and assigned to the highest-scoring one (Thaler and
Ravishankar, 1998, with the logarithmic weights of Schindelhauer and Schomaker, 2005). Scores are
independent across shards, so adding or reweighting a shard only moves records to or from it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.numbering import add_row_numbers

HASH_BITS = 52


def shard_for_key(key: Column, shards: int | Sequence[float]) -> Column:
    """Return the shard for a key, given a count of equally weighted shards or per-shard weights.

    A shard with weight 0 receives no keys, so it can be retired without renumbering the others.
    Keys are hashed as strings, so assignments are stable when the column's type is widened.
    """
    weights = (
        [1.0] * shards
        if isinstance(shards, int)
        else [float(weight) for weight in shards]
    )
    if not any(weights) or min(weights) < 0:
        raise ValueError(
            "Weights must not be negative, and at least one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        hash_value = F.shiftrightunsigned(
            F.xxhash64(key.cast("string"), shard), 64 - HASH_BITS
        )
        score = F.try_divide(F.ln((hash_value + 0.5) / 2**HASH_BITS), weight)
        return F.struct(score.alias("score"), shard.alias("shard"))

    return F.array_max(F.transform(F.lit(weights), score_shard))["shard"]


def assign_shards(
    df: DataFrame, shards: int | Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a consecutive zero-based row number within the shard.

    Slots are ordered by key hash, giving each shard a reproducible pseudorandom order without
    sending it through a single task. Rows with equal keys, including null, share a shard and get
    adjacent slots in arbitrary order. Only the key is used, so texts may be null, empty or long.
    Existing ``shard`` and ``slot`` columns are replaced and all others are preserved. Empty input
    returns no rows.
    """
    key_string = F.col(key).cast("string")
    sharded = df.withColumn("shard", shard_for_key(key_string, shards))
    return add_row_numbers(
        sharded, F.col("shard"), [F.xxhash64(key_string), key_string], "slot"
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new directory as Parquet, partitioned by ``shard``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
