from collections import Counter
from itertools import batched

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions.text import shown
from tallyhouse.operators.gathering import (
    cogroup,
    cogroup_as_text,
    cogroup_paginated,
    group_by_key,
    group_by_key_paginated,
    key_by,
)
from tallyhouse.sources.memory import from_rows
from tests.helpers import collect_multiset, get_max_partition_share, collect_tuples

PAIR_SCHEMA = "key string, value int"
PAIRS_STRATEGY = st.lists(
    st.tuples(st.sampled_from([None, "", "a", "b"]), st.none() | st.integers(-3, 12)),
    min_size=30,
)


def compute_expected_groups(pairs):
    groups = {}
    for key, value in sorted(
        pairs, key=lambda pair: (pair[1] is not None, pair[1] or 0)
    ):
        groups.setdefault(key, []).append(value)
    return groups


@given(PAIRS_STRATEGY)
def test_group_by_key_preserves_duplicates_and_nulls(spark, pairs):
    assert dict(
        collect_tuples(group_by_key(from_rows(spark, pairs, PAIR_SCHEMA)))
    ) == compute_expected_groups(pairs)


@given(PAIRS_STRATEGY, st.integers(1, 6))
def test_paginates_groups_in_sorted_order(
    spark, configure, small_shards, pairs, page_size
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    pairs = [*pairs, ("rare", 1), *((None, n % 40) for n in range(90))]
    actual = collect_tuples(
        group_by_key_paginated(from_rows(spark, pairs, PAIR_SCHEMA), page_size)
    )
    assert {(key, page_no): tuple(page) for key, page_no, page in actual} == {
        (key, page_no): page
        for key, values in compute_expected_groups(pairs).items()
        for page_no, page in enumerate(batched(values, page_size), start=1)
    }


def test_cogroup_returns_one_row_per_key_without_fan_out(spark):
    input_dfs = {
        "numbers": from_rows(spark, [("a", 2), ("a", 1), (None, None)], PAIR_SCHEMA),
        "letters": from_rows(
            spark, [("a", "x")] * 2 + [("b", "y")], "key string, value string"
        ),
        "nothing": from_rows(spark, [], PAIR_SCHEMA),
    }
    assert collect_tuples(cogroup(input_dfs).orderBy("key")) == [
        (None, [None], [], []),
        ("a", [1, 2], ["x", "x"], []),
        ("b", [], ["y"], []),
    ]


def test_cogroup_paginates_each_input_independently(spark, small_shards):
    numbers_df = from_rows(spark, [("a", 7, 3)], f"{PAIR_SCHEMA}, copies bigint")
    letters_df = from_rows(
        spark, [("a", "x")] + [(None, "y")] * 50, "key string, value string"
    )
    pages_df = cogroup_paginated({"numbers": numbers_df, "letters": letters_df}, 2)
    assert collect_tuples(pages_df.orderBy("key", "page_no")) == [
        *((None, page_no, [], ["y", "y"]) for page_no in range(1, 26)),
        ("a", 1, [7, 7], ["x"]),
        ("a", 2, [7], []),
    ]


def test_key_by_combines_value_columns_into_struct(spark):
    df = from_rows(
        spark, [("Ada", "Maths", None)], "student string, subject string, mark int"
    )
    keyed_df = key_by(df, "student", "subject", "mark")
    assert collect_tuples(group_by_key(keyed_df)) == [
        ("Ada", [{"subject": "Maths", "mark": None}])
    ]


def test_distinguishes_null_struct_from_struct_with_null_fields(spark):
    rows = [("a", (1,)), ("a", (None,)), ("a", None)]
    keyed_df = from_rows(spark, rows, "key string, value struct<copies: int>")
    assert collect_tuples(group_by_key(keyed_df)) == [
        ("a", [None, {"copies": None}, {"copies": 1}])
    ]


@given(PAIRS_STRATEGY, PAIRS_STRATEGY)
def test_cogroup_as_text_is_unaffected_by_key_sharding(
    spark, configure, small_shards, left, right
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    input_pairs = {
        "one": left + [(None, n % 40) for n in range(90)],
        "two": [*right, ("rare", 1)],
    }
    input_dfs = {
        name: from_rows(spark, pairs, PAIR_SCHEMA)
        for name, pairs in input_pairs.items()
    }
    groups = [compute_expected_groups(pairs) for pairs in input_pairs.values()]
    expected = Counter()
    for key in groups[0] | groups[1]:
        sides = [side.get(key, []) for side in groups]
        expected[
            key, *map(len, sides), *("+".join(map(str, side)) for side in sides)
        ] += 1
    assert collect_multiset(cogroup_as_text(input_dfs, shown, "+")) == expected


@pytest.mark.parametrize("value", ["id", "7"])
def test_distributes_hot_key_pages_across_partitions(
    spark, configure, small_shards, value
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "'busy' AS key", f"{value} AS value"
    )
    pages_df = group_by_key_paginated(df, 100)
    assert sorted(collect_tuples(pages_df.select("page_no", F.size("values")))) == [
        (page_no, 100) for page_no in range(1, 401)
    ]
    assert get_max_partition_share(pages_df) < 0.4
