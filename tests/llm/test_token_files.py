import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import token_files
from tallyhouse.llm.queries import EXPORT_TOKENIZER, token_file_round_trip
from tallyhouse.llm.token_files import TokenFile, read_token_files, write_token_files
from tallyhouse.llm.tokenizing import get_tokenizer_path
from tests.helpers import collect_tuples, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def write(docs_df, output_dir, end_id=2, **options):
    return write_token_files(
        docs_df,
        str(output_dir),
        get_tokenizer_path(EXPORT_TOKENIZER),
        end_id,
        **options,
    )


@pytest.fixture
def small_batches(monkeypatch, configure):
    monkeypatch.setattr(token_files, "TOKENS_PER_BATCH", 500)
    monkeypatch.setattr(token_files, "CHUNK_BYTES", 300)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


def test_sample_round_trip_preserves_order(
    spark, sample_dir, sample_texts, library_ids
):
    encoded_docs = [
        [*library_ids(EXPORT_TOKENIZER, text), 2] for text in sample_texts.values()
    ]
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in encoded_docs]
    expected = zip(
        sample_texts,
        accumulate(map(len, encoded_docs), initial=0),
        map(len, encoded_docs),
        checksums,
    )
    assert sorted(collect_tuples(token_file_round_trip(spark, sample_dir))) == list(
        expected
    )


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_across_files(
    spark, tmp_path, small_batches, library_ids, end_id
):
    rows = [*EDGE_CASE_ROWS, *((n, f"{generate_text(n, n)} #") for n in range(10, 50))]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    output_dir = tmp_path / "with space"
    assert (
        write(
            docs_df, output_dir, end_id, sequence_length=7, tokens_per_file=400
        ).count()
        > 6
    )
    stored_rows = collect_tuples(
        read_token_files(spark, str(output_dir)).orderBy("start")
    )
    doc_ids, offsets, sizes, _ = zip(*stored_rows)
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]
    assert list(offsets) == [0, *accumulate(sizes)][:-1]
    actual = [
        (doc_id, np.frombuffer(ids, "<u4").tolist())
        for doc_id, _, _, ids in stored_rows
    ]
    expected = [
        (doc_id, [*library_ids(EXPORT_TOKENIZER, text), end_id])
        for doc_id, text in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_random_access_reads_are_zero_copy(spark, tmp_path, small_batches, library_ids):
    text = generate_text(0, 1000)
    (filename,) = values(
        write(create_documents_df(spark, [(1, text)]), tmp_path, sequence_length=64),
        "file",
    )
    ids = [*library_ids(EXPORT_TOKENIZER, text), 2]
    baseline_bytes = pa.total_allocated_bytes()
    token_file = TokenFile(str(tmp_path / filename))
    assert len(token_file) == -(-len(ids) // 64)
    for index in reversed(range(len(token_file))):
        (sequence, mask), expected_ids = (
            token_file[index],
            ids[64 * index : 64 * index + 64],
        )
        assert sequence.tolist() == expected_ids + [0] * (64 - len(expected_ids))
        assert mask.to_pylist() == [
            position < len(expected_ids) for position in range(64)
        ]
        assert (
            not sequence.flags.owndata and pa.total_allocated_bytes() <= baseline_bytes
        )
    with pytest.raises(IndexError):
        token_file[len(token_file)]


def test_reads_only_files_in_manifest_and_rejects_overwrite(spark, tmp_path):
    docs_df = create_documents_df(spark, [(1, "kept")])
    write(docs_df, tmp_path)
    # Simulate an orphaned file from a lost executor.
    (tmp_path / "part-00000000-00000-lost.arrows").write_bytes(b"cut off")
    assert values(read_token_files(spark, str(tmp_path)), "doc_id") == [1]
    with pytest.raises(FileExistsError):
        write(docs_df, tmp_path)


def test_empty_input_writes_empty_manifest(spark, tmp_path):
    assert write(create_documents_df(spark, []), tmp_path).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
