"""Row numbering for groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_with_auto_broadcast
from tallyhouse.workspace import Workspace


def add_row_numbers(
    df: DataFrame, group_key: Column, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add ``output_col`` with consecutive, 0-based row numbers within each group.

    Rows are evenly range-partitioned, numbered within each partition, and offset by the group's
    row count in earlier partitions. The partitions are materialized because their boundaries are
    sampled. Null is treated as a regular group key. Ties are ordered nondeterministically.
    """
    sort_keys = {f"key_{i}": key for i, key in enumerate([group_key, *order_by])}
    keyed_df = df.select(F.struct("*"), *sort_keys.values(), F.spark_partition_id())
    sorted_df = Workspace(df.sparkSession, "slices").materialize(
        keyed_df.toDF("row", *sort_keys, "task")
        # Including the input partition id lets even exact duplicates span several partitions.
        .repartitionByRange(*sort_keys, "task")
        .sortWithinPartitions(*sort_keys)
        .select(
            "row",
            F.struct("key_0", F.spark_partition_id().alias("slice")).alias("part"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    stats_df = sorted_df.groupBy("part").agg(
        F.count("*").alias("n"), F.min("serial").alias("first")
    )
    running_count = F.sum("n").over(
        Window.partitionBy("part.key_0").orderBy("part.slice")
    )
    offsets_df = stats_df.select(
        "part", (running_count - F.col("n") - F.col("first")).alias("shift")
    )
    numbered_row = F.col("row").withField(output_col, F.col("serial") + F.col("shift"))
    return (
        lookup_with_auto_broadcast(sorted_df, offsets_df, "part")
        .select(numbered_row.alias("row"))
        .select("row.*")
    )
