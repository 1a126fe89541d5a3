"""Compute word shingles and MinHash signatures for chunks of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.batches import (
    MEGABYTE,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
)

# Small enough for a chunk's hashes to stay in the CPU cache across all permutations.
CHUNK_BYTES = MEGABYTE // 2
# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True, eq=False)
class Shingles:
    """64-bit shingle hashes for a batch of texts, stored as a flat array with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Hash every ``width``-word shingle in order, splitting words on ASCII whitespace.

        A text shorter than ``width`` words produces one shingle, or none if it has no words.
        """
        parts = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
        dict_encoded = parts.flatten().dictionary_encode()
        word_hashes = hash_strings(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()[is_word]
        ]
        word_offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(parts.value_lengths().to_numpy())
        ]
        # Zero-pad each text so that a short text's shingle does not extend into the next text.
        padded = np.insert(word_hashes, np.repeat(word_offsets[1:], width), 0)
        hashes = np.zeros_like(padded)
        for shift in range(width):
            hashes = (hashes + np.roll(padded, -shift)) * HASH_MULTIPLIER
            hashes ^= hashes >> 32
        n_words = np.diff(word_offsets)
        n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
        starts = word_offsets[:-1] + width * np.arange(len(texts))
        return cls(
            hashes[concat_ranges(starts, starts + n_shingles)],
            lengths_to_offsets(n_shingles),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.offsets[text] : self.offsets[text + 1]]

    def as_sets(self) -> "Shingles":
        """Return a copy with each text's shingles sorted and deduplicated."""
        sorted_shingles = Shingles(self.hashes.copy(), self.offsets)
        for text_index in range(len(self.offsets) - 1):
            sorted_shingles[text_index].sort()
        is_first = np.ones(len(self.hashes) + 1, bool)
        is_first[1:-1] = sorted_shingles.hashes[1:] != sorted_shingles.hashes[:-1]
        is_first[self.offsets] = True
        return Shingles(
            sorted_shingles.hashes[is_first[:-1]],
            lengths_to_offsets(is_first)[self.offsets],
        )

    def overlaps(
        self, text_indices: np.ndarray, sorted_hashes: np.ndarray
    ) -> np.ndarray:
        """Count each selected text's shingles in ``sorted_hashes``. Neither side may be empty."""
        starts = self.offsets[text_indices]
        stops = self.offsets[text_indices + 1]
        hashes = self.hashes[concat_ranges(starts, stops)]
        is_shared = (
            sorted_hashes.take(np.searchsorted(sorted_hashes, hashes), mode="clip")
            == hashes
        )
        return np.add.reduceat(
            is_shared, lengths_to_offsets(stops - starts)[:-1], dtype=np.int64
        )

    def signatures(self, n_permutations: int) -> np.ndarray:
        """Return one MinHash signature row per text, with zeros for texts without shingles."""
        nonempty_indices = np.flatnonzero(self.sizes)
        starts = self.offsets[nonempty_indices]
        min_hashes = [
            np.minimum.reduceat(permuted, starts)
            for permuted in iter_permuted_hashes(self.hashes, n_permutations)
        ]
        signatures = np.zeros((len(self.offsets) - 1, n_permutations), np.uint64)
        signatures[nonempty_indices] = np.transpose(min_hashes)
        return signatures


def iter_permuted_hashes(
    hashes: np.ndarray, n_permutations: int
) -> Iterator[np.ndarray]:
    """Yield the hashes under each fixed permutation, reusing the same output buffer."""
    buffer = np.empty_like(hashes)
    for seed in range(n_permutations):
        odd_multiplier = np.uint64(
            xxhash.xxh3_64_intdigest(b"permutation", seed=seed) | 1
        )
        yield np.multiply(hashes, odd_multiplier, out=buffer)
