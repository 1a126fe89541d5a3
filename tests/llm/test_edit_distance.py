import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.edit_distance import MAX_EDITS, bounded_edit_distance
from tallyhouse.sources.memory import from_rows
from tests.helpers import collect_tuples
from tests.llm.corpus import levenshtein, apply_random_edits


@pytest.mark.parametrize("bound", [0, 1, 2, 5, MAX_EDITS])
def test_matches_reference_levenshtein_up_to_bound(spark, bound):
    rng = random.Random(bound)
    pairs = [("", ""), ("", "a"), ("ab", ""), ("😀é", "é😀")]
    for alphabet in ["ab", "abc é😀"] * 700:
        text = "".join(rng.choices(alphabet, k=rng.choice([1, 4, 12, 70])))
        pairs.append(
            (
                text,
                apply_random_edits(text, rng, rng.randint(0, 2 * bound + 2), alphabet),
            )
        )
    df = from_rows(spark, pairs, "one string, other string")
    actual = collect_tuples(
        df.select(bounded_edit_distance(F.col("one"), F.col("other"), bound))
    )
    assert actual == [(min(levenshtein(*pair), bound + 1),) for pair in pairs]


def test_handles_long_and_null_strings(spark):
    middle = "abc" * 40_000
    df = from_rows(
        spark, [(f"x{middle}y", f"{middle}z"), (None, "")], "one string, other string"
    )
    distances_df = df.select(bounded_edit_distance(F.col("one"), F.col("other"), 2))
    assert collect_tuples(distances_df) == [(2,), (3,)]


def test_rejects_bound_above_max_edits(spark):
    with pytest.raises(ValueError):
        bounded_edit_distance(F.lit("a"), F.lit("b"), MAX_EDITS + 1)
