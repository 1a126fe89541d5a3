from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import near_dedup
from tallyhouse.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tallyhouse.llm.queries import near_duplicate_groups
from tests.helpers import collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    replace_random_words,
    shingle_set,
    with_conflicting_columns,
)


def deduplicate_brute_force(rows):
    sets = [shingle_set(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(sets[i] & sets[j])
        if overlap and 100 * overlap >= 75 * (len(sets[i]) + len(sets[j]) - overlap):
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    result = Counter()
    for (doc_id, _), shingles, group in zip(rows, sets, groups):
        min_doc_id = min({rows[member][0] for member in group} - {None}, default=None)
        result[doc_id, len(shingles), min_doc_id, min_doc_id == doc_id] += 1
    return result


def generate_near_duplicate_corpus():
    """Generate (doc_id, text) rows with varying Jaccard similarity.

    Includes copies above and below the similarity threshold, a chain of overlapping
    documents, and otherwise unrelated documents that share one passage.
    """
    original = generate_text("base", 150)
    passage = generate_text("passage", 100)
    chain = generate_text("chain", 500).split()
    texts = [original.upper(), *[original] * 30]
    texts += [replace_random_words(original, n, n % 8) for n in range(120)]
    texts += [f"{passage} {generate_text(n, 10 + n)}" for n in range(40)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 400, 10)]
    return [((i * 37) % 1000, text) for i, text in enumerate(texts)]


def test_sample_groups_match_brute_force(spark, sample_dir, sample_texts):
    expected = deduplicate_brute_force(list(sample_texts.items()))
    assert collect_multiset(near_duplicate_groups(spark, sample_dir)) == expected


def test_groups_spanning_multiple_blocks_match_brute_force(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(near_dedup, "SHINGLES_PER_BLOCK", 4000)
    rows = generate_near_duplicate_corpus()
    assert collect_multiset(
        group_near_duplicates(create_documents_df(spark, rows))
    ) == deduplicate_brute_force(rows)


def test_handles_edge_cases_short_texts_and_exact_threshold(spark):
    edge_words = generate_text("edge", 104).split()
    below_words = generate_text("below", 104).split()
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (10, "Two  Words"),
            (11, "two\twords\n"),
            (12, "two words more"),
            (13, "TWO WÖRDS"),
        ],
        *[(20, " ".join(edge_words)), (21, " ".join(edge_words[:79]))],
        *[(22, " ".join(below_words)), (23, " ".join(below_words[:78]))],
        *[
            (30, generate_text("no id", 30)),
            (31, "la " * 50),
            (32, "la " * 5),
            (33, "two wÖrds"),
        ],
    ]
    groups = collect_multiset(
        group_near_duplicates(
            with_conflicting_columns(create_documents_df(spark, rows), "kept")
        )
    )
    assert groups == deduplicate_brute_force(rows)
    assert {(21, 75, 20, False), (23, 74, 23, True)} <= set(groups)


def test_keeps_exactly_one_row_per_group(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, generate_text("no id", 30)),
        (9, generate_text("twice", 30) + " more"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    dropped_rows = [
        (4, generate_text("twice", 30)),
        (None, generate_text("no id", 30)),
        rows[-1],
    ]
    assert collect_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        rows
    ) - Counter(dropped_rows)
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_minhash_collisions_follow_assumed_binomial_distribution():
    config = SimilarityConfig()
    word_lists = [generate_text(n, 44).split() for n in range(2000)]
    texts = [" ".join(words[:length]) for words in word_lists for length in (44, 34)]
    signatures = config.sets_of(pa.array(texts)).signatures(config.coordinates)
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert np.mean(collisions) == pytest.approx(128 * 0.75, abs=0.5)
    assert np.var(collisions) == pytest.approx(128 * 0.75 * 0.25, rel=0.15)
    assert 64 < config.least_collisions < collisions.min()


def test_rejects_too_few_signature_coordinates():
    with pytest.raises(ValueError):
        SimilarityConfig(coordinates=4)
