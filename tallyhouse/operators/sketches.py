"""Approximate aggregations that shuffle fixed-size, mergeable sketches instead of raw values."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Per-task sketches are merged into this many groups before the final merge.
NUM_MERGE_GROUPS = 256
# A frequent-items sketch tracking m items has a maximum error of this factor * total count / m.
FREQUENCY_ERROR_FACTOR = 3.5


def estimate_distinct(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the non-null count ``n`` and ``approx_distinct`` per key, plus a null-key total."""
    per_key = df.groupBy(key_col).agg(
        F.count(value_col).alias("n"),
        F.hll_sketch_agg(value_col, DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    overall = per_key.agg(
        F.zeroifnull(F.sum("n")).alias("n"), F.hll_union_agg("sketch").alias("sketch")
    )
    return per_key.unionByName(overall, allowMissingColumns=True).select(
        key_col,
        "n",
        F.zeroifnull(F.hll_sketch_estimate("sketch")).alias("approx_distinct"),
    )


def estimate_frequent_items(
    df: DataFrame, value_col: str, min_support: float
) -> DataFrame:
    """Return frequent values with their estimated count ``approx_n`` and the total ``n_total``.

    Every value with a relative frequency of at least ``min_support`` is returned, and none below
    half of it. The frequency error is at most ``min_support / 4``. Null values are ignored.
    """
    max_error = min_support / 4
    max_items_tracked = F.lit(math.ceil(FREQUENCY_ERROR_FACTOR / max_error))
    top_k = F.lit(math.ceil(2 / min_support))
    merged = (
        df.filter(F.col(value_col).isNotNull())
        .withColumn("_group", F.spark_partition_id() % NUM_MERGE_GROUPS)
        .groupBy("_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col(value_col), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("n"),
        )
        # Group by a constant so that empty input, which has no sketch to merge, yields no rows.
        .groupBy(F.lit("all"))
        .agg(
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), max_items_tracked
            ).alias("sketch"),
            F.sum("n").alias("n_total"),
        )
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return (
        merged.select(F.inline(top_items), "n_total")
        .toDF(value_col, "approx_n", "n_total")
        .filter(F.col("approx_n") >= F.col("n_total") * (min_support - max_error))
    )


def estimate_quantiles(
    df: DataFrame,
    key_col: str,
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the non-null count ``n`` and approximate quantiles per key, without interpolation."""
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(key_col)
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .select(
            key_col,
            "n",
            *(F.col("estimates")[i].alias(name) for i, name in enumerate(quantiles))
        )
    )
