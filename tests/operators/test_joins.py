import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import joins
from tallyhouse.operators.joins import (
    ShardedRows,
    lookup_with_auto_broadcast,
    semi_join,
)
from tallyhouse.operators.skew import BusyKeys
from tallyhouse.parallelism import rebalance_by_key
from tallyhouse.sources.memory import from_rows
from tests.helpers import (
    collect_multiset,
    get_input_files,
    get_executed_plan,
    get_max_partition_share,
    values,
)


@pytest.fixture
def skewed(spark, configure, small_shards):
    """Return a DataFrame with 80% identical rows and a lookup table covering most of its keys."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    join_key = F.when(F.col("id") % 5 > 0, 0).otherwise(
        F.nullif(F.col("id"), F.lit(10))
    )
    df = spark.range(0, 20_000, numPartitions=32).select(join_key.alias("key"))
    return df, spark.range(15_000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("fact")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_sharded_join_reduces_skew_and_preserves_results(skewed, how):
    df, lookup_df = skewed
    baseline_df = df.join(lookup_df, "key", how)
    sharded_df = ShardedRows.of(df, "key").join(lookup_df, how)
    assert collect_multiset(sharded_df) == collect_multiset(baseline_df)
    assert (
        get_max_partition_share(sharded_df) < 0.5 < get_max_partition_share(baseline_df)
    )


@pytest.mark.parametrize("partitions", [4, 50])
def test_join_does_not_shuffle_materialized_side(
    skewed, workspace, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    df, lookup_df = skewed
    df = workspace.materialize(df)
    joined_df = ShardedRows.of(df, "key").stored(workspace).join(lookup_df)
    assert collect_multiset(joined_df) == collect_multiset(df.join(lookup_df, "key"))
    assert get_executed_plan(joined_df).count("Exchange") == 1


def test_only_keys_exceeding_shard_size_are_hot(spark):
    df = spark.range(900_000).selectExpr(
        "CASE id % 3 WHEN 1 THEN id % 30 WHEN 2 THEN id END key"
    )
    hot_keys = BusyKeys.of(df, "key")
    assert values(df.filter(hot_keys.is_busy).distinct(), "key") == [None]
    assert not BusyKeys.of(df.dropna(), "key")


def test_splits_hot_key_regardless_of_compression_ratio(spark, workspace, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    keys_df = spark.range(0, 3_000_000, numPartitions=4).selectExpr(
        "if(id % 4000 > 0, 0, id) AS key"
    )
    df = workspace.materialize(keys_df)
    assert sum(path.stat().st_size for path in get_input_files(df)) < 200_000
    assert values(df.filter(BusyKeys.of(df, "key").is_busy).distinct(), "key") == [0]
    assert get_max_partition_share(rebalance_by_key(df, "key")) < 0.5


@pytest.mark.parametrize("limit, is_broadcast", [(10**6, True), (10**5, False)])
def test_broadcasts_lookup_table_based_on_in_memory_size(
    skewed, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    df, lookup_df = skewed
    lookup_df = lookup_df.filter("key < 5").withColumn(
        "fact", F.array(F.repeat(F.lit("x"), 30_000))
    )
    joined_df = lookup_with_auto_broadcast(
        df.selectExpr("key", "map('of', key) AS notes"), lookup_df, "key"
    )
    assert (
        "BroadcastHashJoin" in get_executed_plan(joined_df.select("key"))
    ) == is_broadcast
    assert joined_df.count() == 16_001


def test_semi_join_is_null_safe(spark):
    df = from_rows(spark, [("a",), ("b",), (None,)], "key string")
    keys_df = from_rows(spark, [(None,), ("b",), ("b",)], "key string")
    assert values(semi_join(df, keys_df), "key") == [None, "b"]
