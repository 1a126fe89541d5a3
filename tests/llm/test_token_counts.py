from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import token_counts
from tallyhouse.llm.batches import hash_strings
from tallyhouse.llm.queries import (
    COUNTING_TOKENIZER,
    EXPORT_TOKENIZER,
    document_token_counts,
)
from tallyhouse.llm.token_counts import (
    TokenCountTable,
    count_tokens,
    build_token_count_table,
)
from tallyhouse.llm.tokenizing import get_tokenizer_path
from tests.helpers import collect_multiset, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def test_sample_counts_match_reference_tokenizer(
    spark, sample_dir, sample_texts, library_ids
):
    expected = Counter()
    for doc_id, text in sample_texts.items():
        n_tokens = len(library_ids(COUNTING_TOKENIZER, text))
        expected[doc_id, len(text.encode()), n_tokens, n_tokens > 4096] += 1
    assert collect_multiset(document_token_counts(spark, sample_dir)) == expected


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, EXPORT_TOKENIZER])
def test_counts_tokens_in_edge_case_rows_without_shuffle(
    spark, workspace, library_ids, name
):
    docs_df = workspace.materialize(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS), "n_tokens")
    )
    counts_df = count_tokens(docs_df, get_tokenizer_path(name))
    assert collect_multiset(counts_df.select("doc_id", "n_tokens")) == Counter(
        (doc_id, len(library_ids(name, text))) for doc_id, text in EDGE_CASE_ROWS
    )
    assert "Exchange" not in get_executed_plan(counts_df)
    assert_conflicting_columns_preserved(counts_df)


def test_broadcast_table_contains_top_pre_tokens_across_partitions(
    spark, monkeypatch, library_ids
):
    monkeypatch.setattr(token_counts, "SUMMARIES_PER_MERGE", 2)
    docs_df = create_documents_df(
        spark,
        [(n, f"the {generate_text(n, 5)} zyxwv the") for n in range(40)],
        partitions=5,
    )
    table = build_token_count_table(
        docs_df, get_tokenizer_path(COUNTING_TOKENIZER), entries=2
    )
    counts = table.get(
        hash_strings(pa.array([" the", " zyxwv", f" {generate_text(0, 1)}"]))
    )
    assert counts.tolist() == [1, len(library_ids(COUNTING_TOKENIZER, "zyxwv")), -1]


def test_token_count_table_resolves_hash_collisions():
    hashes = np.arange(50, dtype=np.uint64) * 101
    table = TokenCountTable(hashes, np.arange(50))
    assert table.get(np.append(hashes, np.uint64(101 * 99))).tolist() == [
        *range(50),
        -1,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            create_documents_df(spark, []), get_tokenizer_path(COUNTING_TOKENIZER)
        ).collect()
        == []
    )
