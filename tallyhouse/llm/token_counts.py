"""Exact token counting using a two-tier lookup within each task.

The first tier is a broadcast hash table of token counts for the corpus's frequent pre-tokens. The
second is a per-worker cache that falls back to the tokenizer on a miss. Counting is map-side:
neither the texts nor their pre-tokens are shuffled.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    WorkerBroadcast,
    hash_strings,
    lengths_to_offsets,
    iter_text_chunks,
)
from tallyhouse.llm.tokenizing import CHUNK_BYTES, Encoder

MAX_TABLE_ENTRIES = 2**16
MAX_ENTRY_BYTES = 48
SUMMARIES_PER_MERGE = 64
SUMMARY_SCHEMA = "pre_tokens array<string>, counts array<bigint>"


class TokenCountTable:
    """Linear-probing table of token counts by pre-token hash (load factor 0.5, 9-byte slots)."""

    EMPTY = 255

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray):
        self._hashes = np.zeros(2 * len(hashes) + 1, np.uint64)
        self._lengths = np.full(len(self._hashes), self.EMPTY, np.uint8)
        pending = np.flatnonzero(lengths < self.EMPTY)
        while len(pending):
            slots, first_indices = np.unique(
                self._slots(hashes[pending]), return_index=True
            )
            self._hashes[slots] = hashes[pending[first_indices]]
            self._lengths[slots] = lengths[pending[first_indices]]
            pending = np.delete(pending, first_indices)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count for each hash, or -1 if it is not in the table."""
        lengths = self._lengths[self._slots(hashes)].astype(np.int64)
        return np.where(lengths == self.EMPTY, -1, lengths)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return the slot containing each hash, or the empty slot where it would be inserted."""
        slots = (hashes % len(self._hashes)).astype(np.int64)
        pending = np.arange(len(hashes))
        while len(pending):
            probe_slots = slots[pending]
            is_collision = (self._lengths[probe_slots] != self.EMPTY) & (
                self._hashes[probe_slots] != hashes[pending]
            )
            pending = pending[is_collision]
            slots[pending] = (probe_slots[is_collision] + 1) % len(self._hashes)
        return slots


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    count_table: TokenCountTable | None = None,
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in the full ``text`` under the given tokenizer.

    Null and empty texts have zero tokens. Rows are counted independently, regardless of id or
    length. An existing ``n_tokens`` column is replaced and all others are preserved. Empty input
    returns no rows.

    Passing ``count_table`` saves a scan of the texts. It must be built with the same tokenizer but
    may come from another corpus, since that only affects performance.
    """
    count_table = count_table or build_token_count_table(documents, tokenizer_path)
    broadcast_lookups = WorkerBroadcast(
        documents.sparkSession, (count_table, Encoder(tokenizer_path))
    )

    @F.arrow_udf("bigint")
    def token_count(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})], CHUNK_BYTES)
        return pa.array(
            np.concatenate(
                [
                    _count_tokens_per_text(chunk, *broadcast_lookups.value)
                    for _, chunk in chunks
                ]
            )
        )

    return documents.withColumn("n_tokens", token_count("text"))


def build_token_count_table(
    documents: DataFrame, tokenizer_path: str, entries: int = MAX_TABLE_ENTRIES
) -> TokenCountTable:
    """Build a table of token counts for up to ``entries`` frequent pre-tokens in the corpus.

    Each partition is aggregated into one bounded-size summary row, and the rows are tree-reduced.
    """
    broadcast_encoder = WorkerBroadcast(documents.sparkSession, Encoder(tokenizer_path))

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = iter_text_chunks(batches, CHUNK_BYTES)
        partial_counts = (
            broadcast_encoder.value.split(texts)[0].value_counts().flatten()
            for _, texts in chunks
        )
        yield _summarise_top_pre_tokens(partial_counts, entries)

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        yield _summarise_top_pre_tokens(
            ((strings.values, counts.values) for strings, counts in rows), entries
        )

    summaries = documents.select("text").mapInArrow(summarise_partition, SUMMARY_SCHEMA)
    n_partitions = summaries.rdd.getNumPartitions()
    while (n_partitions := math.ceil(n_partitions / SUMMARIES_PER_MERGE)) > 1:
        summaries = summaries.repartition(n_partitions).mapInArrow(
            merge_summaries, SUMMARY_SCHEMA
        )
    summary = (
        summaries.repartition(1).mapInArrow(merge_summaries, SUMMARY_SCHEMA).toArrow()
    )
    pre_tokens = (
        summary["pre_tokens"].combine_chunks().flatten().cast(pa.large_string())
    )
    lengths = Encoder(tokenizer_path).ids_of(pre_tokens).value_lengths().to_numpy()
    return TokenCountTable(hash_strings(pre_tokens), lengths)


def _summarise_top_pre_tokens(
    partial_counts: Iterable[tuple[pa.Array, pa.Array]], entries: int
) -> pa.RecordBatch:
    """Merge pre-token counts into one summary row, keeping the top ``entries`` after each step."""
    top_counts = pa.schema({"pre_token": pa.string(), "n": pa.int64()}).empty_table()
    for pre_tokens, counts in partial_counts:
        is_short = pc.less_equal(pc.binary_length(pre_tokens), MAX_ENTRY_BYTES)
        new_counts = pa.table([pre_tokens, counts], schema=top_counts.schema).filter(
            is_short
        )
        grouped = pa.concat_tables([top_counts, new_counts]).group_by(
            "pre_token", use_threads=False
        )
        totals = grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
        top_counts = totals.take(np.argsort(-totals["n"].to_numpy())[:entries])
    row = [
        pa.ListArray.from_arrays([0, len(c)], c.combine_chunks())
        for c in top_counts.columns
    ]
    return pa.record_batch(row, ["pre_tokens", "counts"])


def _count_tokens_per_text(
    texts: pa.LargeStringArray, count_table: TokenCountTable, encoder: Encoder
) -> np.ndarray:
    pre_tokens, offsets = encoder.split(texts)
    dict_encoded = pre_tokens.dictionary_encode()
    lengths = count_table.get(hash_strings(dict_encoded.dictionary))
    is_miss = lengths < 0
    lengths[is_miss] = (
        encoder.ids_of(dict_encoded.dictionary.filter(is_miss))
        .value_lengths()
        .to_numpy()
    )
    return np.diff(
        lengths_to_offsets(lengths[dict_encoded.indices.to_numpy()])[offsets]
    )
