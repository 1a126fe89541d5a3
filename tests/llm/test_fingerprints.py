import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.fingerprints import (
    NUM_LANES,
    MODULUS,
    add_fingerprints,
    delete_paragraphs,
    fingerprint,
    from_hex,
    insert_paragraphs,
    estimate_cosine_similarity,
    to_hex,
    sum_fingerprints,
)
from tallyhouse.sources.memory import from_rows
from tests.helpers import evaluate, get_executed_plan, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)


def compute_expected_sums(text):
    sums = [0] * NUM_LANES
    for paragraph in filter(None, (text or "").split("\n")):
        digest = hashlib.sha512(paragraph.encode()).hexdigest()
        sums = [
            (lane + 2 * int(digit, 16) - 15) % MODULUS
            for lane, digit in zip(sums, digest)
        ]
    return sums


def test_edge_case_fingerprints_match_reference_without_python_udfs(spark):
    df = create_documents_df(spark, [*EDGE_CASE_ROWS, (9, "wraps around\n" * 6000)])
    result_df = add_fingerprints(with_conflicting_columns(df, "fingerprint"))
    actual = collect_tuples(
        result_df.select("text", "fingerprint", from_hex(to_hex(F.col("fingerprint"))))
    )
    assert len(actual) == len(EDGE_CASE_ROWS) + 1
    assert all(
        compute_expected_sums(text) == lanes == parsed for text, lanes, parsed in actual
    )
    assert not re.search("Python|InArrow|InPandas", get_executed_plan(result_df))
    assert_conflicting_columns_preserved(result_df)


def test_fingerprint_ignores_paragraph_order_but_not_duplicates(spark):
    original, reordered, *others = evaluate(
        spark, fingerprint, ["a\nb", "b\n\na\n", "a\nb\nb", "ab"]
    )
    assert original == reordered and original not in others


def test_incremental_updates_match_full_recompute(spark):
    def apply_updates(text):
        inserted = insert_paragraphs(fingerprint(text), F.lit("new\nb"))
        return delete_paragraphs(delete_paragraphs(inserted, F.lit("a")), F.lit(None))

    assert evaluate(spark, apply_updates, ["a\nb\na"]) == [
        compute_expected_sums("b\nnew\nb\na")
    ]


def test_document_fingerprints_sum_to_corpus_fingerprint(spark):
    for rows, text in (([(1, "a\nb"), (2, "a"), (3, None)], "a\na\nb"), ([], "")):
        fingerprinted_df = add_fingerprints(create_documents_df(spark, rows))
        total_df = fingerprinted_df.agg(sum_fingerprints(F.col("fingerprint")))
        assert collect_tuples(total_df) == [(compute_expected_sums(text),)]


def test_cosine_similarity_approximates_paragraph_overlap(spark):
    def build_text(start):
        return "\n".join(map(str, range(start, start + 100)))

    pairs = [(build_text(0), build_text(start)) for start in (0, 10, 50, 100)] + [
        ("", None),
        ("", "a"),
    ]
    df = from_rows(spark, pairs, "one string, other string")
    actual = collect_tuples(
        df.select(
            estimate_cosine_similarity(
                fingerprint(F.col("one")), fingerprint(F.col("other"))
            )
        )
    )
    assert [value for (value,) in actual] == pytest.approx(
        [1, 0.9, 0.5, 0, 1, 0], abs=0.2
    )
    assert (actual[0], actual[4], actual[5]) == ((1,), (1,), (0,))
