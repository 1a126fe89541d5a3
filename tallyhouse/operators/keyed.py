"""Per-key aggregations. Null is treated as a regular key.

Every operator here aggregates map-side before the shuffle, so a hot key contributes only a few
rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyhouse.functions.aggregates import to_long_checked, exact_mean, exact_sum


def count_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return each distinct key with its row count ``n``."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def sum_per_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each key with the exact ``total`` of an integer or integer array column."""
    if isinstance(df.schema[value_col].dataType, ArrayType):
        df = df.withColumn(value_col, F.explode_outer(value_col))
    return df.groupBy(*keys).agg(
        to_long_checked(exact_sum(F.col(value_col))).alias("total")
    )


def mean_per_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each key with its count of non-null integers ``n`` and their ``mean``, 0.0 if none."""
    mean = exact_mean(F.col(value_col))
    return df.groupBy(*keys).agg(F.count(value_col).alias("n"), mean.alias("mean"))


def global_mean(
    df: DataFrame, value_col: str, *, with_default: bool = True
) -> DataFrame:
    """Return ``n`` and ``mean`` over all rows.

    If there are no values, the mean is 0.0, or no row is returned when ``with_default`` is false.
    """
    mean_df = mean_per_key(df, [], value_col)
    return mean_df if with_default else mean_df.filter(F.col("n") > 0)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows per key, with their 1-based rank in ``rank_col``.

    ``order_by`` should fully order distinct rows; any remaining ties are broken arbitrarily.
    """

    def rank_and_limit(
        candidates_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= limit
        )

    # Up to this threshold, Spark itself applies the limit within each partition before the shuffle.
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit > threshold:
        with_partition_df = df.withColumn("_task", F.spark_partition_id())
        df = rank_and_limit(with_partition_df, [*keys, "_task"]).drop("_task", rank_col)
    return rank_and_limit(df, keys)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key: the one with the greatest ``order_by`` values."""
    return top_per_key(df, keys, [F.desc(name) for name in order_by], 1, "_place").drop(
        "_place"
    )


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key, assuming rows with the same key are identical.

    This outperforms ``dropDuplicates`` on wide, mostly unique rows, and leaves them sorted.
    """
    return latest_per_key(df, keys, keys)
