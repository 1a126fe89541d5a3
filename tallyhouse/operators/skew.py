"""Hot key detection and salting for skewed data."""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SHARD = 100_000
MAX_SHARDS = 8192
# Enough samples to estimate a key's row count within 10% at the hot key threshold.
SAMPLES_PER_SHARD = 200
# Any hot key beyond this limit accounts for less than 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000


@dataclass(frozen=True)
class BusyKeys:
    """Shard counts by key hash for hot keys, those with more than ``ROWS_PER_SHARD`` rows.

    This only affects partitioning: results are the same whichever keys are treated as hot.
    """

    key: str
    shards: Mapping[int, int]

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> "BusyKeys":
        """Detect hot keys. Scans all keys but shuffles only a fixed fraction of their hashes."""
        fraction = min(1.0, SAMPLES_PER_SHARD / ROWS_PER_SHARD)
        sampled_hashes = rows.select(F.xxhash64(key).alias("hash")).sample(
            fraction, seed=0
        )
        required_shards = F.ceil(F.count("*") / (fraction * ROWS_PER_SHARD)).alias(
            "shards"
        )
        hot_keys = (
            sampled_hashes.groupBy("hash")
            .agg(required_shards)
            .filter(F.col("shards") > 1)
        )
        return cls(key, dict(hot_keys.orderBy(F.desc("shards")).take(MAX_HOT_KEYS)))

    def __bool__(self) -> bool:
        return bool(self.shards)

    @property
    def is_busy(self) -> Column:
        """Whether a row has a hot key."""
        return self._is_among(self.shards) if self else F.lit(False)

    @property
    def shard_count(self) -> Column:
        """The number of shards for a row's key, rounded up to a power of two."""
        hashes_by_shard_count = defaultdict(list)
        count_expr = F.lit(1)
        for key_hash, required_shards in self.shards.items():
            hashes_by_shard_count[
                min(2 ** (required_shards - 1).bit_length(), MAX_SHARDS)
            ].append(key_hash)
        for num_shards, hashes in hashes_by_shard_count.items():
            count_expr = F.when(self._is_among(hashes), num_shards).otherwise(
                count_expr
            )
        return count_expr

    @property
    def sharded_key(self) -> list[str]:
        """The columns to shuffle on after ``deal_out`` or ``replicate``."""
        return [self.key, "_shard"] if self else [self.key]

    def deal_out(self, rows: DataFrame) -> DataFrame:
        """Salt each row by assigning it to one of its key's shards."""
        hashable_cols = [
            name for name, dtype in rows.dtypes if not re.search("map<|variant", dtype)
        ]
        # The partition ID spreads exact duplicates across shards and is stable across retries.
        shard = F.pmod(F.hash(*hashable_cols, F.spark_partition_id()), self.shard_count)
        return rows.withColumn("_shard", shard) if self else rows

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's shards."""
        shard_ids = F.sequence(F.lit(0), self.shard_count - 1)
        return rows.withColumn("_shard", F.explode(shard_ids)) if self else rows

    def _is_among(self, hashes: Iterable[int]) -> Column:
        # A SQL string sends the list to the JVM in one call instead of one per value.
        return F.expr(
            f"xxhash64(`{self.key}`) IN ({', '.join(f'{value}L' for value in hashes)})"
        )
