import random
from collections import Counter

import pytest

from tallyhouse.llm import line_dedup
from tallyhouse.llm.line_dedup import (
    remove_duplicate_lines_and_drop_emptied,
    remove_duplicate_lines,
)
from tests.helpers import collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    levenshtein,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


def deduplicate_lines_brute_force(rows, max_edits, min_chars):
    def is_near_duplicate(left, right):
        min_len, max_len = sorted([len(left), len(right)])
        return (
            min_len >= min_chars
            and max_len - min_len <= max_edits
            and levenshtein(left, right) <= max_edits
        )

    seen, result = set(), Counter()
    for doc_id, text in sorted(rows):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            trimmed = line.strip(" \t\r")
            if not trimmed or not (
                trimmed in seen
                or any(is_near_duplicate(trimmed, other) for other in seen)
            ):
                retained_lines.append(line)
            seen.add(trimmed)
        result[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return result


def generate_corpus_with_typos(seed):
    """Generate documents by adding random typos to a few base lines, some of them periodic."""
    rng = random.Random(seed)
    base_lines = [generate_text(n, rng.randint(2, 7), "abcdé😀") for n in range(12)] + [
        "ab" * 12,
        "a" * 20,
    ]

    def generate_line():
        edited = apply_random_edits(
            rng.choice(base_lines), rng, rng.randint(0, 4), "abx 😀"
        )
        return rng.choice([edited, edited, edited, f"\t{edited}\r", ""])

    return [
        (doc_id, "\n".join(generate_line() for _ in range(6))) for doc_id in range(60)
    ]


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_matches_brute_force_deduplication(spark, edits):
    rows = generate_corpus_with_typos(edits)
    deduplicated_df = remove_duplicate_lines(
        create_documents_df(spark, rows), edits, least_chars=12
    )
    assert collect_multiset(deduplicated_df) == deduplicate_lines_brute_force(
        rows, edits, 12
    )


def test_matches_brute_force_with_skewed_segments_and_shuffle_joins(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(line_dedup, "LINES_PER_BLOCK", 4)
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            f"Posted by user {rng.randrange(10**5)} in the main forum\nAll rights reserved",
        )
        for doc_id in range(90)
    ]
    assert collect_multiset(
        remove_duplicate_lines(create_documents_df(spark, rows))
    ) == deduplicate_lines_brute_force(rows, 2, 30)


def test_preserves_edge_case_rows_and_extra_columns(spark):
    df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "n_removed"
    )
    deduplicated_df = remove_duplicate_lines(df)
    assert collect_multiset(
        deduplicated_df.select("doc_id", "text", "n_lines", "n_removed")
    ) == Counter(
        (doc_id, text, 0 if text is None else text.count("\n") + 1, 0)
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_drops_only_documents_emptied_by_deduplication(spark):
    line = generate_text("shared", 12)
    long_line = generate_text("huge", 30_000)
    rows = [
        (None, line),
        (1, f"{line}!\n\n"),
        (2, f"own\n{line}\n{long_line}"),
        (3, f"x{long_line}y"),
    ]
    result_df = remove_duplicate_lines_and_drop_emptied(
        create_documents_df(spark, [*rows, (4, None), (5, "\n")])
    )
    assert collect_multiset(result_df) == Counter(
        [(None, line), (2, f"own\n{long_line}"), (4, None), (5, "\n")]
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_duplicate_lines(create_documents_df(spark, [])).isEmpty()
