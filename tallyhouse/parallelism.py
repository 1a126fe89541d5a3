"""Partitioning and concurrency helpers for improving core utilization."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")

# Spark does not split a file scan into tasks smaller than this.
MIN_SPLIT_BYTES = 4 * 1024 * 1024
BYTES_PER_PARTITION = 64 * 1024 * 1024
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks that the application can run concurrently."""
    return spark.sparkContext.defaultParallelism


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``. No job is run."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def partitions_for(df: DataFrame) -> int:
    """Choose a partition count where Spark cannot adapt it at runtime, as for buckets and state.

    The count scales with input size, from one per core up to the session's shuffle partitions.
    """
    target_partitions = max(
        get_core_count(df.sparkSession), estimate_size_bytes(df) // BYTES_PER_PARTITION
    )
    return min(target_partitions, get_shuffle_partitions(df.sparkSession))


def rebalance_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Repartition by key into similarly sized partitions, splitting skewed keys."""
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return df.hint("rebalance", key_col)
    # The rebalance hint requires AQE. Range partitioning does the same but costs a sampling pass.
    with_partition_id = df.withColumn("_task", F.spark_partition_id())
    return with_partition_id.repartitionByRange(key_col, "_task").drop("_task")


def repartition_if_small(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Repartition a small input, across all cores by default, before expensive per-row work.

    Streams and inputs large enough to be scanned by ``num_partitions`` tasks are not shuffled.
    """
    num_partitions = num_partitions or get_core_count(df.sparkSession)
    if df.isStreaming or estimate_size_bytes(df) >= num_partitions * MIN_SPLIT_BYTES:
        return df
    return df.repartition(num_partitions)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results in order.

    Exceptions are raised only after every step has finished, so cleanup never races with a write.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
