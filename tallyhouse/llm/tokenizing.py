"""Text encoding with a pretrained tokenizer, cached so that each distinct word is encoded once.

A subword tokenizer never merges across certain boundaries, such as the end of a word. Texts are
split into pre-tokens at those boundaries, and the tokenizer library encodes only those missing from
the worker's cache. The resulting ids match the library's output for the whole text.
"""

import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tallyhouse.llm.batches import MEGABYTE, lengths_to_offsets, get_text_buffers

CHUNK_BYTES = 4 * MEGABYTE
CACHE_BYTES = 40 * MEGABYTE

# Characters that any tokenizer treats as whitespace, plus SentencePiece's space marker.
WHITESPACE_CHARS = (
    "".join(filter(str.isspace, map(chr, range(0x3001)))) + "\u180e\u200b\ufeff▁"
)
# Synthetic text covering edge cases where tokenizers differ. Splitting must not change its ids.
PROBE_TEXT = (
    " It's 3.14, e.g. in the U.S.  or\tat a.com, isn't it?\n\nOf the end.\r\n"
    "café au lait,naïve \u00a0 x ▁ y 漢字 😀 ΟΔΟΣ 12 345;\n  (a) ... <s> <|endoftext|> z "
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A ``.json`` tokenizer or a SentencePiece ``.model`` with a cache of encoded pre-tokens.

    The file is read at construction, so executors need no local copy. No BOS or EOS ids are added,
    truncation and padding are disabled, and special tokens inside a text get the library's default
    handling. If splitting changes a tokenizer's ids for ``PROBE_TEXT``, the encoder falls back to
    fewer delimiters or none, which only affects speed.
    """

    def __init__(self, path: str, cache_bytes: int = CACHE_BYTES):
        if not path.endswith((".json", ".model")):
            raise ValueError(f"Expected a .json or .model tokenizer, not {path}")
        self._model = Path(path).read_bytes()
        self._is_sentencepiece = path.endswith(".model")
        self._cache = _PreTokenCache(cache_bytes)

    def encode(
        self, texts: pa.LargeStringArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and the text offsets."""
        pre_tokens, text_offsets = self.split(texts)
        dict_encoded = pre_tokens.dictionary_encode()
        ids = self.ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())[text_offsets]
        terminated_ids = np.insert(ids.flatten().to_numpy(), offsets[1:], end_id)
        return terminated_ids, offsets + np.arange(len(offsets))

    def split(
        self, texts: pa.LargeStringArray
    ) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Return the flattened pre-tokens and the offsets that delimit each text."""
        return self._split(texts, self._cuts)

    def ids_of(self, pre_tokens: pa.LargeStringArray) -> pa.ListArray:
        """Return each pre-token's ids, using the cache. The pre-tokens must be distinct."""
        return self._cache.get(pre_tokens, self._encode_each)

    @property
    def vocabulary_size(self) -> int:
        tokenizer = self._library
        return (
            tokenizer.vocab_size()
            if self._is_sentencepiece
            else tokenizer.get_vocab_size()
        )

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor | tokenizers.Tokenizer:
        if self._is_sentencepiece:
            return sentencepiece.SentencePieceProcessor(model_proto=self._model)
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cuts(self) -> bytes:
        """The delimiters that are safe to split before with this tokenizer."""

        def encode_probe(delimiters: bytes) -> pa.Array:
            pre_tokens, _ = self._split(
                pa.array([PROBE_TEXT, PROBE_TEXT.strip()], pa.large_string()),
                delimiters,
            )
            return self._encode_each(pre_tokens).flatten()

        candidates = [b" "] if self._is_sentencepiece else [b" \n.,", b" "]
        return next(
            (chars for chars in candidates if encode_probe(chars) == encode_probe(b"")),
            b"",
        )

    def _split(
        self, texts: pa.Array, delimiters: bytes
    ) -> tuple[pa.LargeStringArray, np.ndarray]:
        if self._is_sentencepiece:
            # SentencePiece prepends a space to its input, so make every pre-token start with one.
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        data, offsets = get_text_buffers(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[_find_split_offsets(data, delimiters)] = True
        # Keep a trailing space with its word; on its own, stripping it would leave an empty input.
        is_start[offsets - 1] = False
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
        pre_tokens = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, buffers)
        return pre_tokens, np.searchsorted(starts, offsets)

    def _encode_each(self, pre_tokens: pa.Array) -> pa.ListArray:
        strings = pre_tokens.to_numpy(zero_copy_only=False).tolist()
        if self._is_sentencepiece:
            ids = self._library.encode(
                [string[1:] for string in strings], num_threads=1
            )
        else:
            ids = [
                encoding.ids
                for start in range(0, len(strings), 1000)
                for encoding in self._library.encode_batch_fast(
                    strings[start : start + 1000], add_special_tokens=False
                )
            ]
        return pa.array(ids, pa.list_(pa.uint32()))


def _find_split_offsets(data: np.ndarray, delimiters: bytes) -> np.ndarray:
    """Find delimiters to split at: whitespace after non-whitespace, punctuation after a letter."""
    is_delimiter = np.zeros(len(data), bool)
    for delimiter in delimiters:
        is_delimiter[2:] |= data[2:] == delimiter
    offsets = np.flatnonzero(is_delimiter)
    prev_bytes = data[offsets - 1]
    may_end_whitespace = np.zeros(256, bool)
    may_end_whitespace[[char.encode()[-1] for char in WHITESPACE_CHARS]] = True
    # UTF-8 lead bytes from 0xC3 up start letters and symbols, which disambiguates the final byte.
    after_visible = ~may_end_whitespace[prev_bytes] | (data[offsets - 2] >= 0xC3)
    after_letter = ((prev_bytes | 0x20) >= ord("a")) & ((prev_bytes | 0x20) <= ord("z"))
    return offsets[np.where(data[offsets] <= ord(" "), after_visible, after_letter)]


class _PreTokenCache:
    """Caches pre-tokens and their ids in Arrow arrays, using a fifth of the memory of a dict."""

    def __init__(self, max_bytes: int):
        self._most_bytes = max_bytes
        self._pre_tokens = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int32)

    def get(
        self, keys: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        matches = pc.index_in(self._pre_tokens, keys).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        self._uses[hits] += 1
        slots = np.full(len(keys), -1)
        slots[matches[hits]] = hits
        misses = keys.filter(slots < 0)
        slots[slots < 0] = len(self._ids) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, encode(misses)])
        self._pre_tokens = pa.concat_arrays([self._pre_tokens, misses])
        self._uses = np.pad(self._uses, (0, len(misses)))
        ids = self._ids.take(slots)
        while (
            len(self._ids)
            and self._pre_tokens.nbytes + self._ids.nbytes > self._most_bytes
        ):
            self._forget_less_used_half()
        return ids

    def _forget_less_used_half(self) -> None:
        top_slots = np.argsort(-self._uses)[: len(self._uses) // 2]
        self._pre_tokens, self._ids = self._pre_tokens.take(top_slots), self._ids.take(
            top_slots
        )
        self._uses = self._uses[top_slots] // 2
