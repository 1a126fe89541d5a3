"""Token ids stored in Arrow stream files that a training loop can memory-map.

A folder holds ``.arrows`` files and a Parquet ``manifest``. Every row of a file is one sequence:

* ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids if the vocabulary needs them.
* ``attention_mask``: a fixed-size list of booleans, false only for the padding that ends a file.
* ``documents``: the ``doc_id`` and end offset of each document that ends in the sequence.

Documents can span sequences, but never files. Every task attempt writes to unique file names, and
readers only use files listed in the manifest, so partial output from a lost executor is never
visible.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import WorkerBroadcast, pack_token_ids, iter_text_chunks
from tallyhouse.llm.tokenizing import CHUNK_BYTES, Encoder
from tallyhouse.parallelism import get_shuffle_partitions
from tallyhouse.sources.filesystem import Folder

TOKENS_PER_BATCH = 2**20
MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint, n_sequences bigint"

# A chunk of documents: (doc ids, flattened token ids, document boundary offsets).
EncodedDocuments = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    tokens_per_file: int = 2**28,
) -> DataFrame:
    """Write each text's token ids plus ``end_id`` by ascending ``doc_id``; return the manifest.

    Texts are not truncated, and a null or empty text is written as just ``end_id``. Null doc ids
    sort first, ties are broken by text hash, and duplicate rows are kept. Empty input produces an
    empty manifest. Other columns are ignored. The folder must be new or empty, and accessible to
    both Spark and pyarrow. Files roll over soon after reaching ``tokens_per_file`` tokens.
    """
    spark = documents.sparkSession
    output_dir = Folder(spark, folder)
    if not output_dir.is_empty():
        raise FileExistsError(f"{folder} is not empty")
    output_dir.create()
    base_path = output_dir.full_path()
    encoder_bc = WorkerBroadcast(spark, Encoder(tokenizer_path))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_bc.value
        partition_id = TaskContext.get().partitionId()
        id_dtype = (
            np.uint16 if max(encoder.vocabulary_size - 1, end_id) < 2**16 else np.uint32
        )
        chunks = iter_text_chunks(batches, CHUNK_BYTES)
        encoded = (
            (rows["doc_id"], *encoder.encode(texts, end_id)) for rows, texts in chunks
        )
        for file_index, first_chunk in enumerate(encoded):
            file_name = (
                f"part-{partition_id:08d}-{file_index:05d}-{uuid.uuid4().hex}.arrows"
            )
            batcher = _SequenceBatcher(sequence_length, id_dtype)
            filesystem, path = _resolve_filesystem(f"{base_path}/{file_name}")
            with filesystem.open_output_stream(path) as sink:
                with pa.ipc.new_stream(sink, batcher.schema) as writer:
                    for batch in batcher.cut(
                        chain([first_chunk], encoded), tokens_per_file
                    ):
                        writer.write_batch(batch)
            yield pa.record_batch({"file": [file_name], "n_tokens": [batcher.n_tokens]})

    input_df = documents.select(
        F.col("doc_id").cast("bigint"),
        "text",
        F.xxhash64("text"),
        F.spark_partition_id(),
    )
    files_df = (
        input_df.toDF("doc_id", "text", "tie", "task")
        .repartitionByRange("doc_id", "tie", "task")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
        .mapInArrow(write_partition, "file string, n_tokens bigint")
    )
    # The unpartitioned window is safe because there is only one small row per file.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    n_sequences = F.ceil(F.col("n_tokens") / sequence_length).alias("n_sequences")
    manifest_df = files_df.select("file", start.alias("start"), "n_tokens", n_sequences)
    manifest_df.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``file`` with its global token offset (``start``), token and sequence counts."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` is binary, packed as little-endian
    unsigned 32-bit integers. Files are read one batch at a time.
    """
    base_path = Folder(spark, folder).full_path()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            filesystem, path = _resolve_filesystem(f"{base_path}/{entry['file']}")
            with filesystem.open_input_file(path) as source:
                yield from _reassemble_documents(
                    pa.ipc.open_stream(source), entry["start"]
                )

    manifest_df = read_manifest(spark, folder).repartition(
        get_shuffle_partitions(spark)
    )
    return manifest_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFile:
    """Random access to one file's sequences. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, path: str):
        filesystem, path = _resolve_filesystem(path)
        with filesystem.open_input_file(path) as source:
            self._batches = list(pa.ipc.open_stream(source))
        self._length = sum(map(len, self._batches))

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return read-only views of a sequence's token ids and attention mask."""
        batch_index, row = divmod(range(self._length)[index], len(self._batches[0]))
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


class _SequenceBatcher:
    """Packs one file's documents into equal-sized batches of sequences; the last may be smaller."""

    def __init__(self, length: int, id_dtype: type):
        self.n_tokens = 0
        self._length = length
        self._ids = np.zeros(0, id_dtype)
        self._doc_ids = pa.array([], pa.int64())
        self._ends = np.zeros(0, np.int64)
        self.schema = self._take(0).schema

    def cut(
        self, encoded: Iterable[EncodedDocuments], target_tokens: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches until ``target_tokens`` is reached, leaving later chunks unconsumed."""
        batch_size = max(1, TOKENS_PER_BATCH // self._length) * self._length
        for doc_ids, ids, offsets in encoded:
            self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
            self._ends = np.concatenate([self._ends, len(self._ids) + offsets[1:]])
            self._ids = np.concatenate([self._ids, ids.astype(self._ids.dtype)])
            self.n_tokens += len(ids)
            while len(self._ids) >= batch_size:
                yield self._take(batch_size)
            if self.n_tokens >= target_tokens:
                break
        if len(self._ids):
            yield self._take(len(self._ids))

    def _take(self, size: int) -> pa.RecordBatch:
        ids = np.pad(self._ids[:size], (0, -size % self._length))
        mask = np.pad(np.ones(size, bool), (0, len(ids) - size))
        doc_offsets = np.searchsorted(
            self._ends, np.arange(0, len(ids) + 1, self._length), "right"
        )
        n_docs = doc_offsets[-1]
        ends = ((self._ends[:n_docs] - 1) % self._length + 1).astype(np.int32)
        documents = pa.StructArray.from_arrays(
            [self._doc_ids[:n_docs], ends], ["doc_id", "end"]
        )
        self._ids, self._doc_ids = self._ids[size:], self._doc_ids[n_docs:]
        self._ends = self._ends[n_docs:] - size
        columns = {
            "input_ids": pa.FixedSizeListArray.from_arrays(ids, self._length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, self._length),
            "documents": pa.ListArray.from_arrays(doc_offsets, documents),
        }
        return pa.record_batch(columns)


def _reassemble_documents(
    batches: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    """Reassemble documents from the packed sequences of one file."""
    pending_ids = np.zeros(0, np.uint32)
    for batch in batches:
        sequences = batch["input_ids"]
        docs = batch["documents"].flatten()
        rows = pc.list_parent_indices(batch["documents"]).to_numpy()
        ends = (
            len(pending_ids)
            + rows * sequences.type.list_size
            + docs.field("end").to_numpy()
        )
        ids = np.concatenate([pending_ids, sequences.flatten().to_numpy()])
        offsets = np.concatenate([[0], ends])
        columns = {
            "doc_id": docs.field("doc_id"),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": pack_token_ids(ids, offsets),
        }
        yield pa.record_batch(columns)
        pending_ids = ids[offsets[-1] :]
        start = start + offsets[-1]


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a pyarrow filesystem and path."""
    if re.match(r"(?!file:)\w+://", path):
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
    return fs.LocalFileSystem(use_mmap=True), re.sub(r"^file:(//)?", "", path)
