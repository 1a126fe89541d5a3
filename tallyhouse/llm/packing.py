"""Pack documents into training sequences using sum-of-squares bin packing.

Based on Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). Each piece is
placed to minimize the sum of squared counts of partially filled sequences per fill level. This
keeps many different gap sizes available, so later pieces often fill a sequence exactly.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    WorkerBroadcast,
    lengths_to_offsets,
    pack_token_ids,
    concat_ranges,
    iter_text_chunks,
)
from tallyhouse.llm.tokenizing import CHUNK_BYTES, Encoder

SEQUENCE_LENGTH = 4096
SEQUENCE_IDS_PER_TASK = 2**32
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


class OpenSequences:
    """Track one task's partially filled sequences by fill level."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._opened = 0
        # Empty and full sequences are not counted, so the first and last entries stay zero.
        self._counts = np.zeros(capacity + 1, np.int32)
        self._numbers = defaultdict(list)

    def place(self, size: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence index and the piece's offset."""
        level = self._best_level(size)
        if level:
            sequence_index = self._numbers[level].pop()
            self._counts[level] -= 1
        else:
            sequence_index = self._opened
            self._opened += 1
        if level + size < self._capacity:
            self._numbers[level + size].append(sequence_index)
            self._counts[level + size] += 1
        return sequence_index, level

    def _best_level(self, size: int) -> int:
        """Return the fill level minimizing the sum of squares, preferring the fullest on ties."""
        counts = self._counts
        max_level = self._capacity - size
        levels = np.flatnonzero(counts[: max_level + 1] > 0)[::-1]
        if not len(levels):
            return 0
        # Incrementing a count n changes the sum by 2n + 1; decrementing changes it by 1 - 2n.
        deltas = 2 * (counts[levels + size] - counts[levels] + 1)
        if levels[0] == max_level:
            deltas[0] -= 1
        best_index = deltas.argmin()
        return (
            int(levels[best_index]) if deltas[best_index] <= 2 * counts[size] + 1 else 0
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack documents and return one row per piece, with its ``sequence_id`` and ``offset``.

    Each text is tokenized in full and followed by ``eos_token_id``, for ``doc_tokens`` tokens in
    total. Only documents longer than ``capacity`` are split, into full sequences and a remainder.
    A piece covers ``length`` tokens from ``start``, stored in the binary ``ids`` column as
    little-endian unsigned 32-bit integers.

    Null or empty texts produce only ``eos_token_id``. Every row is packed, including those with
    null or duplicate ids. Empty input returns no pieces, and other columns are ignored.

    Partitions are packed independently, without a shuffle, so avoid very small input partitions.
    Rows are processed in hash order, which mixes document sizes and is deterministic on retries.
    Sequence ids are unique but not consecutive.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    broadcast_encoder = WorkerBroadcast(documents.sparkSession, Encoder(tokenizer_path))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_sequences = OpenSequences(capacity)
        for rows, texts in iter_text_chunks(batches, CHUNK_BYTES):
            token_ids, offsets = broadcast_encoder.value.encode(texts, eos_token_id)
            doc_lengths = np.diff(offsets)
            n_pieces = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
            lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
            placements = np.array(
                [open_sequences.place(length) for length in lengths.tolist()]
            )
            columns = {
                "doc_id": rows["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "sequence_id": rows["task"][0].as_py() * SEQUENCE_IDS_PER_TASK
                + placements[:, 0],
                "offset": placements[:, 1],
                "ids": pack_token_ids(token_ids, lengths_to_offsets(lengths)),
            }
            yield pa.record_batch(columns)

    return (
        documents.select(F.col("doc_id").cast("bigint"), "text")
        .sortWithinPartitions(F.xxhash64("doc_id", "text"), "doc_id")
        .withColumn("task", F.spark_partition_id())
        .mapInArrow(pack_partition, PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_token_id: int = 0, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id``, with padded ``ids``, document ids and piece lengths."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_bytes = F.lit(pad_token_id.to_bytes(4, "little"))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.rpad(concatenated_ids, 4 * capacity, pad_bytes).alias("ids"),
    )
