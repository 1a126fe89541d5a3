"""Test helpers for inspecting results, query plans and data files."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.memory import from_rows

at = datetime.fromisoformat


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows in order as tuples, with TIMESTAMP values as timezone-aware datetimes."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(collect_tuples(df))


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values, sorted with nulls first."""
    return [value for (value,) in collect_tuples(df.select(column).orderBy(column))]


def evaluate(
    spark: SparkSession,
    func: Callable[[Column], Column],
    inputs: list,
    data_type: str = "string",
) -> list:
    """Apply a column function to each input value and return the results."""
    df = from_rows(spark, [(value,) for value in inputs], f"value {data_type}")
    return [result for (result,) in collect_tuples(df.select(func(F.col("value"))))]


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_scanned_partitions(df: DataFrame) -> int:
    """Return the number of partitions selected by the table scan."""
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    return scan.selectedPartitions().partitionCount()


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def local_path(location: str) -> Path:
    return Path(unquote(urlparse(location).path))


def get_input_files(df: DataFrame) -> set[Path]:
    return set(map(local_path, df.inputFiles()))


def list_data_files(location: str) -> set[Path]:
    """Return all Parquet files under a directory, including those no table references."""
    return set(local_path(location).rglob("*.parquet"))


def inject_failure(df: DataFrame) -> DataFrame:
    """Add a filter that raises an error when the DataFrame is evaluated."""
    return df.filter("if(spark_partition_id() >= 0, raise_error('Broken'), true)")


class Stopped(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_at(
    owner: object, name: str, *, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Patch a function or method to raise `Stopped` just before or after the given call number."""
    original, call_count = getattr(owner, name), 0

    def wrapper(*args, **kwargs):
        nonlocal call_count
        call_count += 1
        if call_count != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped

    with patch.object(owner, name, wrapper):
        yield
