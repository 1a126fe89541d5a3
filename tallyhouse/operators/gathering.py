"""Group-by-key and cogroup operators that collect all values of each key.

Collections have a ``key`` and a ``value`` column, as produced by ``key_by``. Null keys, null values
and duplicates are kept, and lists are sorted with nulls first. An optional ``copies`` column gives
the number of occurrences of each row.

A whole list has to fit in one row. If a key may have too many values for that, use
``cogroup_paginated``; if only an aggregate is needed, use ``tallyhouse.operators.keyed``.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.runs import collect_runs, join_runs, expand_runs
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.operators.skew import BusyKeys
from tallyhouse.operators.unions import union_all
from tallyhouse.parallelism import get_shuffle_partitions

# A task that both counts and collects holds its rows twice, so it needs a smaller partition.
TASKS_PER_INPUT_TASK = 4


def key_by(df: DataFrame, key: str, *value_cols: str) -> DataFrame:
    """Reshape rows to ``key`` and ``value``. Multiple value columns become one struct."""
    value = F.col(value_cols[0]) if len(value_cols) == 1 else F.struct(*value_cols)
    return df.select(F.col(key).alias("key"), value.alias("value"))


def cogroup(collections: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per key with one list per collection, empty where the key is absent.

    Duplicates are counted first, in a shuffle on key and value that spreads a hot key across the
    cluster, so only its distinct values are sent to a single task.
    """
    counts_df = _count_copies(_union_with_source(collections))
    list_cols = (
        expand_runs(_collect_source_runs(counts_df, name)).alias(name)
        for name in collections
    )
    return counts_df.groupBy("key").agg(*list_cols)


def cogroup_as_text(
    collections: Mapping[str, DataFrame],
    formatter: Callable[[Column], Column],
    separator: str,
    *,
    shuffle_once: bool = False,
) -> DataFrame:
    """Like ``cogroup``, but return each list as delimited text, with its item count in ``n_NAME``.

    Duplicates are counted first. A hot key's values are never collected in one task: they are
    range-partitioned, sorted and formatted in parallel, and only the text is concatenated.

    With ``shuffle_once``, the remaining keys are counted and collected in a single shuffle. This
    shuffles less data unless most of their rows are duplicates. The partition count is derived
    from the input's, so the collections should be materialized.
    """

    def aggregate_as_text(df: DataFrame, *group_cols: str) -> DataFrame:
        counts = (F.zeroifnull(F.sum(_source_copy_count(name))) for name in collections)
        texts = (
            join_runs(_collect_source_runs(df, name), formatter, separator)
            for name in collections
        )
        output_cols = [
            *group_cols,
            *(f"n_{name}" for name in collections),
            *collections,
        ]
        return df.groupBy(*group_cols).agg(*counts, *texts).toDF(*output_cols)

    def concat_fragments(name: str) -> Column:
        fragments = F.collect_list(
            F.when(F.col(f"n_{name}") > 0, F.struct("_slice", name))
        )
        return F.array_join(F.sort_array(fragments)[name], separator).alias(name)

    union_df = _union_with_source(collections)
    hot_keys = BusyKeys.of(union_df, "key")
    regular_df = union_df.filter(~hot_keys.is_busy)
    if shuffle_once:
        n_partitions = TASKS_PER_INPUT_TASK * union_df.rdd.getNumPartitions()
        regular_df = regular_df.repartition(
            max(n_partitions, get_shuffle_partitions(union_df.sparkSession)), "key"
        )
    regular_text_df = aggregate_as_text(_count_copies(regular_df), "key")
    if not hot_keys:
        return regular_text_df
    hot_df = (
        _count_copies(union_df.filter(hot_keys.is_busy))
        .repartitionByRange("key", "_source", *collections)
        .withColumn("_slice", F.spark_partition_id())
    )
    counts = (F.sum(f"n_{name}").alias(f"n_{name}") for name in collections)
    fragments_df = aggregate_as_text(hot_df, "key", "_slice")
    hot_text_df = fragments_df.groupBy("key").agg(
        *counts, *map(concat_fragments, collections)
    )
    return regular_text_df.unionByName(hot_text_df)


def group_by_key(df: DataFrame) -> DataFrame:
    """Return one row per ``key`` with the list of its ``values``."""
    return cogroup({"values": df})


def group_by_key_paginated(df: DataFrame, page_size: int) -> DataFrame:
    """Return each key's sorted ``values`` in pages of at most ``page_size``, ``page_no`` from 1."""
    return cogroup_paginated({"values": df}, page_size)


def cogroup_paginated(
    collections: Mapping[str, DataFrame], page_size: int
) -> DataFrame:
    """Like ``cogroup``, but paginate every list, returning one row per key and ``page_no``.

    Shorter lists are padded with empty pages. No single row or task has to hold all values of a
    hot key, however large it is.
    """
    if page_size < 1:
        raise ValueError("A page must hold at least one value")

    def collect_page(name: str) -> Column:
        entry = F.when(F.col("_source") == name, F.struct("_position", name))
        return F.sort_array(F.collect_list(entry))[name].alias(name)

    def paginate(df: DataFrame) -> DataFrame:
        page_no = F.floor(F.col("_position") / page_size) + 1
        return df.groupBy("key", page_no.alias("page_no")).agg(
            *map(collect_page, collections)
        )

    union_df = _union_with_source(collections)
    if any("copies" in df.columns for df in collections.values()):
        union_df = union_df.withColumn(
            "copies", F.explode(F.sequence(F.lit(1), "copies"))
        )
    hot_keys = BusyKeys.of(union_df, "key")
    position = (
        F.row_number().over(Window.partitionBy("key", "_source").orderBy(*collections))
        - 1
    )
    # One shuffle on the key serves both the window and the page aggregation.
    pages_df = paginate(
        union_df.filter(~hot_keys.is_busy)
        .repartition("key")
        .withColumn("_position", position)
    )
    if hot_keys:
        group_key = F.struct("key", "_source")
        order_by = list(map(F.col, collections))
        numbered_df = add_row_numbers(
            union_df.filter(hot_keys.is_busy), group_key, order_by, "_position"
        )
        pages_df = pages_df.unionByName(paginate(numbered_df))
    return pages_df


def _union_with_source(collections: Mapping[str, DataFrame]) -> DataFrame:
    """Union the collections, with a ``_source`` tag and one value column per collection."""

    def align_schema(source: str, df: DataFrame) -> DataFrame:
        value_cols = [
            F.col("value") if name == source else F.lit(None) for name in collections
        ]
        copies = F.col("copies") if "copies" in df.columns else F.lit(1)
        tagged_df = df.select("key", F.lit(source), *value_cols, copies)
        return tagged_df.toDF("key", "_source", *collections, "copies")

    return union_all(align_schema(name, df) for name, df in collections.items())


def _count_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.drop("copies").columns).agg(F.sum("copies").alias("copies"))


def _source_copy_count(source: str) -> Column:
    return F.when(F.col("_source") == source, F.col("copies"))


def _collect_source_runs(df: DataFrame, source: str) -> Column:
    return collect_runs(
        F.col(source), df.schema[source].dataType, _source_copy_count(source)
    )
