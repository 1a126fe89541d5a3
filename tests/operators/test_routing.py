import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tallyhouse.operators.routing import route, split_by_category, split_by_index
from tallyhouse.operators.unions import union_all
from tallyhouse.operators.words import count_characters, count_words, route_words
from tallyhouse.sources.memory import from_rows
from tests.helpers import collect_multiset, collect_tuples, values


@pytest.fixture
def colours(spark):
    return from_rows(
        spark, [("red",), ("red",), ("blue",), ("Red",), (None,)], "colour string"
    )


def test_split_outputs_are_disjoint_and_complete(colours):
    outputs = split_by_category(colours, "colour", ["red", "green", "blue"])
    assert [values(df, "colour") for df in outputs.values()] == [
        ["red", "red"],
        [],
        ["blue"],
    ]
    assert collect_multiset(
        union_all([*outputs.values(), outputs.set_aside])
    ) == collect_multiset(colours)


def test_strict_split_raises_on_unmatched_rows_when_any_output_is_read(colours):
    with pytest.raises(PySparkException, match="No output for row"):
        split_by_category(colours, "colour", ["red", "blue"], strict=True)[0].collect()


def test_out_of_range_index_routes_to_unmatched_output(spark):
    outputs = split_by_index(spark.range(-1, 3), F.col("id"), 2)
    assert values(outputs.set_aside, "id") == [-1, 2]
    assert 2 not in outputs


def test_rows_can_match_multiple_routes_or_none(spark):
    outputs = route(
        spark.range(4), {"even": F.col("id") % 2 == 0, "small": F.col("id") < 2}
    )
    assert {tag: values(df, "id") for tag, df in outputs.items()} == {
        "even": [0, 2],
        "small": [0, 1],
    }


def test_words_matching_prefix_are_also_routed_by_length(spark):
    lines_df = from_rows(spark, [("Tide TIMBER moss harbour",)], "line string")
    outputs = route_words(lines_df, short_length=4, prefix="tI")
    assert {tag: values(df, "word") for tag, df in outputs.items()} == {
        "Short_Words": ["Tide", "moss"],
        "Long_Words": ["TIMBER", "harbour"],
        "Start_With": ["TIMBER", "Tide"],
    }


def test_count_words_tokenizes_before_lowercasing(spark):
    counts_df = count_words(
        from_rows(spark, [("İZ ΟΔΟΣ οδος",)], "line string"), lower=True
    )
    assert dict(collect_tuples(counts_df)) == {"İZ".lower(): 1, "οδος": 2}
    assert (
        dict(collect_tuples(count_characters(counts_df)))["\N{COMBINING DOT ABOVE}"]
        == 1
    )


def test_union_all_matches_columns_by_name_and_preserves_duplicates(spark):
    df = from_rows(spark, [("a", "b")], "x string, y string")
    assert collect_tuples(union_all([df, df.select("y", "x"), df])) == [("a", "b")] * 3
    with pytest.raises(AnalysisException):
        union_all([df, df.toDF("x", "z")])
    with pytest.raises(ValueError):
        union_all([])
