import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.operators import keyed
from tallyhouse.operators.gathering import group_by_key
from tallyhouse.sources.memory import from_rows
from tests.awkward_data import LARGEST, SMALLEST
from tests.helpers import get_executed_plan, collect_tuples

PAIR_SCHEMA = "key string, value bigint"


def test_sum_per_key_matches_for_scalar_and_array_columns(spark):
    df = from_rows(
        spark, [("a", 1), ("a", 1), ("a", None), (None, -4), ("b", None)], PAIR_SCHEMA
    )
    expected = {"a": 2, None: -4, "b": 0}
    assert dict(collect_tuples(keyed.sum_per_key(df, ["key"], "value"))) == expected
    assert (
        dict(collect_tuples(keyed.sum_per_key(group_by_key(df), ["key"], "values")))
        == expected
    )


def test_empty_or_null_array_sums_to_zero(spark):
    df = from_rows(spark, [("a", []), ("b", None)], "key string, value array<bigint>")
    assert dict(collect_tuples(keyed.sum_per_key(df, ["key"], "value"))) == {
        "a": 0,
        "b": 0,
    }


def test_sum_and_mean_are_exact_when_extreme_values_cancel(spark):
    df = from_rows(
        spark,
        [("a", v) for v in (LARGEST, LARGEST, 12, SMALLEST, SMALLEST)],
        PAIR_SCHEMA,
    )
    assert collect_tuples(keyed.sum_per_key(df, ["key"], "value")) == [("a", 10)]
    assert collect_tuples(keyed.mean_per_key(df, ["key"], "value")) == [("a", 5, 2.0)]


@pytest.mark.parametrize("ansi", [True, False])
def test_sum_per_key_raises_on_bigint_overflow(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    df = from_rows(spark, [("a", LARGEST), ("a", 1)], PAIR_SCHEMA)
    with pytest.raises(PySparkException, match="does not fit in 64 bits"):
        keyed.sum_per_key(df, ["key"], "value").collect()


def test_global_mean_of_empty_input_returns_zero_or_no_rows(spark):
    empty_df = from_rows(spark, [], PAIR_SCHEMA)
    assert collect_tuples(keyed.global_mean(empty_df, "value")) == [(0, 0.0)]
    assert (
        collect_tuples(keyed.global_mean(empty_df, "value", with_default=False)) == []
    )


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_per_key_matches_full_sort(spark, limit):
    df = spark.range(0, 9000, numPartitions=3).withColumn(
        "key", F.when(F.col("id") % 3 > 0, 1)
    )
    actual = collect_tuples(keyed.top_per_key(df, ["key"], [F.desc("id")], limit))
    for key in (1, None):
        ids = [n for n in reversed(range(9000)) if (n % 3 > 0) == bool(key)][:limit]
        assert sorted((rank, n) for n, k, rank in actual if k == key) == list(
            enumerate(ids, start=1)
        )


def test_top_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    plan = get_executed_plan(keyed.top_per_key(df, ["key"], [F.asc("id")], 3))
    assert "Partial" in plan.partition("Exchange")[2]


def test_latest_per_key_returns_entire_row(spark):
    rows = [("a", 1, 9, "old"), ("a", 2, 1, "tied"), ("a", 2, 2, None)]
    rows = from_rows(spark, rows, "key string, time int, id int, place string")
    assert collect_tuples(keyed.latest_per_key(rows, ["key"], ["time", "id"])) == [
        ("a", 2, 2, None)
    ]
