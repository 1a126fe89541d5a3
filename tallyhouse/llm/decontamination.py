"""Detect benchmark items in training documents using MinHash containment search.

The Jaccard similarity between a short item and a long document is too low for MinHash to detect.
Following Zhu et al., "LSH Ensemble" (2016), items are partitioned by size, and each partition is
queried with document windows of comparable size. Containment then implies a lower bound on
similarity, which determines the signature length. An item that collides with any window is verified
against all of the document's shingles. Item signatures are computed in Spark and broadcast as an
index, so documents are searched without a shuffle.

A long quotation leaks an item even if it covers only a small fraction of it, so the items'
overlapping passages form an extra partition. Passages match verbatim, so the hash is the signature.

If the benchmark is too large to broadcast, the search falls back to a join on document hashes.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    MEGABYTE,
    WorkerBroadcast,
    lengths_to_offsets,
    concat_ranges,
    get_text_buffers,
    iter_text_chunks,
)
from tallyhouse.llm.documents import (
    select_keyed_texts,
    unnest_rows,
    join_document_results,
)
from tallyhouse.llm.shingles import (
    CHUNK_BYTES,
    HASH_MULTIPLIER,
    Shingles,
    iter_permuted_hashes,
)
from tallyhouse.operators.joins import lookup_with_auto_broadcast, semi_join
from tallyhouse.workspace import Workspace

PUNCTUATION_AS_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class ContainmentRule:
    """Match documents that contain at least ``threshold`` of an item's ``width``-word shingles.

    A passage of ``passage_words`` consecutive words (at least one shingle long) also matches.

    Matching ignores case and ASCII punctuation. There are no false positives, and passages are
    always detected. Without a passage match, the false negative rate is at most ``miss_rate`` for
    an item quoted contiguously, and somewhat higher for one scattered across the document.

    ``index_bytes`` caps the index size per worker; the default fits about 20,000 short items.
    Larger benchmarks fall back to a shuffle join, so set it as high as memory allows.
    """

    threshold: float = 0.75
    width: int = 5
    miss_rate: float = 1e-6
    index_bytes: int = 48 * MEGABYTE
    passage_words: int = 13

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and self.width > 0 and 0 < self.miss_rate < 1):
            raise ValueError(
                "Threshold and miss rate must be from 0 to 1, and the width positive"
            )
        if self.passage_words < 1:
            raise ValueError("A passage must have at least one word")

    @property
    def coordinates(self) -> int:
        """Signature length needed for a partition's smallest item, a quarter of the window size."""
        min_similarity = self.threshold / (4 + 1 - self.threshold)
        return math.ceil(math.log(self.miss_rate) / math.log(1 - min_similarity))

    def shingles_of(self, texts: pa.LargeStringArray) -> Shingles:
        data, offsets = get_text_buffers(pc.utf8_lower(texts))
        buffers = map(
            pa.py_buffer, (offsets, data.tobytes().translate(PUNCTUATION_AS_SPACE))
        )
        normalized_texts = pa.Array.from_buffers(
            pa.large_string(), len(texts), [None, *buffers]
        )
        return Shingles.of(normalized_texts, self.width)

    def passages_of(self, shingles: Shingles) -> Shingles:
        """Hash every sliding window of ``passage_words`` words. Shorter texts produce no hashes."""
        shingles_per_passage = max(self.passage_words - self.width + 1, 1)
        hashes = np.zeros_like(shingles.hashes)
        for shift in range(shingles_per_passage):
            hashes = (hashes + np.roll(shingles.hashes, -shift)) * HASH_MULTIPLIER
            hashes ^= hashes >> 32
        starts = shingles.offsets[:-1]
        sizes = np.maximum(shingles.sizes - shingles_per_passage + 1, 0)
        return Shingles(
            hashes[concat_ranges(starts, starts + sizes)], lengths_to_offsets(sizes)
        )


def mark_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Add ``contaminated``, sorted matching ``item_ids`` and maximum ``containment`` (0 if none).

    ``benchmark_df`` has ``item_id`` and ``text`` columns. Texts of any length are searched in full.
    Null or blank texts and items never match. An item shorter than one shingle is weak evidence, so
    it only matches a text consisting of exactly its words. An item with a null id flags the
    document but is omitted from ``item_ids``. Duplicate rows get the same result, and rows with
    null or shared ids are evaluated independently. Other columns are preserved unless they share a
    name with an output column. Either input may be empty. ``containment`` is always a fraction of
    the whole item, so it can be below the threshold when only a passage matches.
    """
    joined_df = join_document_results(
        documents_df, find_benchmark_matches(documents_df, benchmark_df, rule)
    )
    return unnest_rows(
        joined_df,
        contaminated=F.isnotnull("containment"),
        containment=F.zeroifnull("containment"),
        item_ids=F.coalesce("item_ids", F.array()),
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Drop the rows that ``mark_contaminated`` would flag and return the rest unchanged."""
    matches_df = find_benchmark_matches(documents_df, benchmark_df, rule).drop(
        "item_ids"
    )
    return unnest_rows(
        join_document_results(documents_df, matches_df).filter("containment IS NULL")
    )


def find_benchmark_matches(
    documents_df: DataFrame, benchmark_df: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return ``item_ids`` and the maximum ``containment`` for each matching ``document`` key."""
    spark = documents_df.sparkSession
    texts = select_keyed_texts(documents_df)
    with Workspace(spark, "benchmark") as scratch:
        items = benchmark_df.select("item_id", "text").filter("text != ''").distinct()
        items = scratch.materialize(_compute_item_signatures(items, rule))
        # The index uses 8 bytes per shingle and 20 bytes per signature value or passage.
        item_bytes = 8 * F.size("shingles").cast("bigint") + 20 * (
            F.size("passages") + rule.coordinates
        )
        can_broadcast = (
            items.agg(F.sum(item_bytes)).first()[0] or 0
        ) <= rule.index_bytes
        search = _search_by_broadcast if can_broadcast else _search_by_join
        matches_df = (
            search(texts, items, rule, scratch)
            .groupBy("document")
            .agg(F.sort_array(F.collect_set("item_id")), F.max("containment"))
            .toDF("document", "item_ids", "containment")
        )
        return Workspace(spark, "leaks").materialize(matches_df)


def _compute_item_signatures(items: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return ``item_id``, ``shingles``, ``passages``, ``signature`` and surrogate key ``item``."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_text_chunks(batches, CHUNK_BYTES):
            shingles = rule.shingles_of(chunk)
            shingle_sets = shingles.as_sets()
            passages = rule.passages_of(shingles).as_sets()
            offsets = np.arange(len(chunk) + 1) * rule.coordinates
            signatures = Shingles(
                shingle_sets.signatures(rule.coordinates).ravel(), offsets
            )
            columns = [
                rows["item_id"],
                *map(_shingles_to_arrow, (shingle_sets, passages, signatures)),
            ]
            yield pa.record_batch(
                columns, ["item_id", "shingles", "passages", "signature"]
            )

    hash_schema = (
        "shingles array<bigint>, passages array<bigint>, signature array<bigint>"
    )
    signatures_df = items.mapInArrow(
        compute_signatures, f"item_id {dict(items.dtypes)['item_id']}, {hash_schema}"
    )
    return signatures_df.withColumn("item", F.monotonically_increasing_id())


def _search_by_broadcast(
    texts: DataFrame, items: DataFrame, rule: ContainmentRule, scratch: Workspace
) -> DataFrame:
    """Find and materialize matches using a broadcast index. All items must fit in one index."""
    broadcast_index = WorkerBroadcast(
        texts.sparkSession, _BenchmarkIndex(items.toArrow(), rule)
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = broadcast_index.value
        for rows, chunk in iter_text_chunks(batches, CHUNK_BYTES):
            if matches := list(index.matches(chunk)):
                text_indices, item_indices, containment = map(pa.array, zip(*matches))
                columns = (
                    rows["document"].take(text_indices),
                    index.item_ids.take(item_indices),
                    containment,
                )
                yield pa.record_batch(
                    list(columns), ["document", "item_id", "containment"]
                )

    key_type = dict(texts.dtypes)["document"]
    item_id_type = dict(items.dtypes)["item_id"]
    schema = f"document {key_type}, item_id {item_id_type}, containment double"
    matches_df = scratch.materialize(texts.mapInArrow(search_batches, schema))
    broadcast_index.release()
    return matches_df


def _search_by_join(
    texts: DataFrame, items: DataFrame, rule: ContainmentRule, scratch: Workspace
) -> DataFrame:
    """Find matches using a join. Supports any number of items and has no false negatives.

    The join key is a shingle or passage hash, since a text has far fewer of those than window
    signature values. Only candidate texts are shingled again to compute their overlap with an item.
    """
    probes_df = scratch.materialize(_build_probe_hashes(items, rule, scratch))
    bloom_filter = WorkerBroadcast(
        texts.sparkSession, _BloomFilter(probes_df, rule.index_bytes)
    )
    # Force a sort-merge join: Spark sizes the hashes by their source texts and may broadcast them.
    candidate_pairs_df = scratch.materialize(
        _hashes(texts, rule, bloom_filter)
        .join(probes_df.hint("merge"), "hash")
        .groupBy("document", "item")
        .agg(F.max("quoted").alias("quoted"))
    )
    bloom_filter.release()
    candidate_texts_df = semi_join(
        texts, candidate_pairs_df.select("document").distinct()
    )
    return (
        lookup_with_auto_broadcast(
            candidate_pairs_df, items.select("item", "item_id", "shingles"), "item"
        )
        .withColumn("size", F.size("shingles"))
        .select(
            "document",
            "item",
            "item_id",
            "quoted",
            "size",
            F.explode("shingles").name("hash"),
        )
        .join(
            _hashes(candidate_texts_df, rule).hint("merge"),
            ["document", "hash"],
            "left_semi",
        )
        .groupBy("document", "item", "item_id", "quoted", "size")
        .agg((F.count("*") / F.col("size")).alias("containment"))
        .filter(F.col("quoted") | (F.col("containment") >= rule.threshold))
    )


def _build_probe_hashes(
    items: DataFrame, rule: ContainmentRule, scratch: Workspace
) -> DataFrame:
    """Return ``hash`` values per ``item``, at least one of which occurs in any matching text.

    Includes all passages (flagged ``quoted``) and one more shingle than a match is allowed to miss.
    This prefix filter uses the rarest shingles, so common phrases do not inflate candidate pairs.
    """
    shingles_df = items.selectExpr(
        "item", "size(shingles) AS size", "explode(shingles) AS hash"
    )
    shared_counts_df = scratch.materialize(
        shingles_df.groupBy("hash").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("item").orderBy(
        F.asc_nulls_first("count"), "hash"
    )
    return (
        lookup_with_auto_broadcast(shingles_df, shared_counts_df, "hash", "left")
        .withColumn("rarer", F.row_number().over(frequency_window) - 1)
        .filter((F.col("size") - F.col("rarer")) / F.col("size") >= rule.threshold)
        .selectExpr("item", "hash", "false AS quoted")
        .unionByName(
            items.selectExpr("item", "explode(passages) AS hash", "true AS quoted")
        )
    )


def _hashes(
    texts: DataFrame, rule: ContainmentRule, bloom_filter: WorkerBroadcast | None = None
) -> DataFrame:
    """Return each shingle and passage ``hash`` per ``document``, optionally Bloom-filtered."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_text_chunks(batches, CHUNK_BYTES):
            shingles = rule.shingles_of(chunk)
            for hash_sets in (shingles.as_sets(), rule.passages_of(shingles).as_sets()):
                mask = (
                    bloom_filter.value.passes(hash_sets.hashes)
                    if bloom_filter
                    else slice(None)
                )
                keys = rows["document"].take(_get_text_indices(hash_sets)[mask])
                hashes = hash_sets.hashes[mask]
                yield pa.record_batch(
                    [keys, pa.array(hashes.view(np.int64))], ["document", "hash"]
                )

    return texts.mapInArrow(
        hash_texts, f"document {dict(texts.dtypes)['document']}, hash bigint"
    )


class _BloomFilter:
    """A size-bounded Bloom filter that prunes most non-matching hashes before the join."""

    def __init__(self, probes_df: DataFrame, size: int):
        # Each 64-bit word takes 16 bytes when collected together with its index.
        self._words = np.zeros(max(min(probes_df.count(), size // 16), 1), np.uint64)
        word_index = F.shiftrightunsigned("hash", 12) % len(self._words)
        bitmask = F.expr(
            "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(hash >> 6 & 63))"
        )
        nonzero_words = probes_df.groupBy(word_index).agg(F.bit_or(bitmask)).toArrow()
        self._words[nonzero_words[0].to_numpy()] = (
            nonzero_words[1].to_numpy().view(np.uint64)
        )

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        bitmask = (1 << (hashes & 63)) | (1 << (hashes >> 6 & 63))
        return (self._words[(hashes >> 12) % len(self._words)] & bitmask) == bitmask


class _BenchmarkIndex:
    """An index of item shingle sets and signatures, partitioned by item size in powers of two."""

    def __init__(self, items: pa.Table, rule: ContainmentRule):
        self.item_ids = items["item_id"].combine_chunks()
        self._rule = rule
        self._sets = _shingles_from_arrow(items["shingles"])
        passages = _shingles_from_arrow(items["passages"])
        signatures = _shingles_from_arrow(items["signature"]).hashes.reshape(
            -1, rule.coordinates
        )
        sizes = self._sets.sizes
        exponents = np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
        self._partitions = {
            2
            ** exponent: _Partition.of(
                np.flatnonzero((exponents == exponent) & (sizes > 0)), signatures
            )
            for exponent in np.unique(exponents[sizes > 0]).tolist()
        }
        self._passages = _Partition(_get_text_indices(passages), passages.hashes)

    def matches(self, texts: pa.LargeStringArray) -> Iterator[tuple[int, int, float]]:
        """Yield ``(text index, item index, containment)`` for each match."""
        shingles = self._rule.shingles_of(texts)
        collisions = self._collisions(shingles)
        passage_matches = self._quotations(shingles)
        for text_index in collisions.keys() | passage_matches.keys():
            quoted_items = self._passages.items_with(passage_matches[text_index])
            lsh_candidates = [
                self._partitions[size].items_with(values)
                for size, values in collisions[text_index].items()
            ]
            candidates = np.unique(np.concatenate([quoted_items, *lsh_candidates]))
            containment = (
                self._sets.overlaps(candidates, np.sort(shingles[text_index]))
                / self._sets.sizes[candidates]
            )
            for match_index in np.flatnonzero(
                (containment >= self._rule.threshold)
                | np.isin(candidates, quoted_items)
            ):
                yield text_index, candidates[match_index], containment[match_index]

    def _quotations(self, shingles: Shingles) -> dict[int, set[int]]:
        """Return the passage hashes shared with any item, keyed by text index."""
        passage_matches = defaultdict(set)
        passages = self._rule.passages_of(shingles)
        positions, values = self._passages.look_up(passages.hashes[np.newaxis])
        for text_index, value in zip(
            _get_text_indices(passages)[positions].tolist(), values.tolist()
        ):
            passage_matches[text_index].add(value)
        return passage_matches

    def _collisions(self, shingles: Shingles) -> dict[int, dict[int, set[int]]]:
        """Return window signature values shared with any item, by text index and partition size."""
        collisions = defaultdict(lambda: defaultdict(set))
        text_indices = _get_text_indices(shingles)
        for size, signatures in self._window_signatures(shingles.hashes):
            windows, values = self._partitions[size].look_up(signatures)
            for window in np.unique(windows).tolist():
                # A window can cross text boundaries, so assign its collisions to all texts it spans.
                for text_index in set(
                    text_indices[window * size : (window + 2) * size].tolist()
                ):
                    collisions[text_index][size].update(
                        values[windows == window].tolist()
                    )
        return collisions

    def _window_signatures(
        self, hashes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(size, signatures)`` per partition, with one column per ``2 * size`` window.

        The stride is ``size``, so any span as long as the partition's items fits inside one window.
        """
        if not self._partitions or not len(hashes):
            return
        size = min(self._partitions)
        blocks = (
            np.pad(hashes, (0, -len(hashes) % size), "edge").reshape(-1, size).T.copy()
        )
        min_hashes = np.array(
            [
                permuted.min(axis=0)
                for permuted in iter_permuted_hashes(blocks, self._rule.coordinates)
            ]
        )
        while size <= max(self._partitions):
            signatures = min_hashes.copy()
            np.minimum(min_hashes[:, :-1], min_hashes[:, 1:], out=signatures[:, :-1])
            if size in self._partitions:
                yield size, signatures
            size, min_hashes = 2 * size, signatures[:, ::2]


class _Partition:
    """Inverted index of one size bucket by signature value. Coordinates do not share values."""

    def __init__(self, items: np.ndarray, values: np.ndarray):
        sort_order = np.argsort(values)
        self._values = values[sort_order]
        self._items = items[sort_order].astype(np.int32)
        # Prefilter on the low bits to reject most lookups without a binary search.
        self._may_occur = np.zeros(2 ** max(17, (4 * len(values)).bit_length()), bool)
        self._may_occur[self._low_bits(values)] = True

    @classmethod
    def of(cls, items: np.ndarray, signatures: np.ndarray) -> "_Partition":
        return cls(np.repeat(items, signatures.shape[1]), signatures[items].ravel())

    def look_up(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indices and values of the signature entries found in the index."""
        entries = signatures.ravel()
        candidate_indices = np.flatnonzero(
            self._may_occur.take(self._low_bits(entries))
        )
        indexed_values = self._values.take(
            np.searchsorted(self._values, entries[candidate_indices]), mode="clip"
        )
        match_indices = candidate_indices[indexed_values == entries[candidate_indices]]
        return match_indices % signatures.shape[1], entries[match_indices]

    def items_with(self, values: set[int]) -> np.ndarray:
        query_values = np.fromiter(values, np.uint64)
        bounds = (
            np.searchsorted(self._values, query_values, side)
            for side in ("left", "right")
        )
        return np.unique(self._items[concat_ranges(*bounds)])

    def _low_bits(self, values: np.ndarray) -> np.ndarray:
        return values.view(np.int64) & (len(self._may_occur) - 1)


def _shingles_to_arrow(shingles: Shingles) -> pa.ListArray:
    offsets = pa.array(shingles.offsets, pa.int32())
    return pa.ListArray.from_arrays(offsets, shingles.hashes.view(np.int64))


def _shingles_from_arrow(column: pa.ChunkedArray) -> Shingles:
    list_array = column.combine_chunks()
    offsets = lengths_to_offsets(list_array.value_lengths().to_numpy())
    return Shingles(list_array.flatten().to_numpy().view(np.uint64), offsets)


def _get_text_indices(shingles: Shingles) -> np.ndarray:
    """Return the index of the source text for each hash."""
    return np.repeat(np.arange(len(shingles.sizes)), shingles.sizes)
