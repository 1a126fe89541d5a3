import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.batches import iter_text_chunks
from tallyhouse.llm.tokenizing import WHITESPACE_CHARS, Encoder, get_tokenizer_path
from tests.llm.corpus import generate_text

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
TEXT_FRAGMENTS = [
    *"    \n\n..,'aZ7éàΣİ漢😀\u0301\x00",
    "'s",
    "the",
    "<|endoftext|>",
    "<s>",
    "</s>",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS)
    | st.sampled_from(WHITESPACE_CHARS)
    | st.characters(codec="utf-8")
)


@cache
def forgetful_encoder(name):
    return Encoder(get_tokenizer_path(name), cache_bytes=2000)


def encode(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.large_string()), end_id=2)
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=300)
@given(texts=st.lists(TEXTS.map("".join), min_size=1, max_size=5))
def test_cached_pre_token_encoding_matches_full_text_encoding(library_ids, name, texts):
    assert encode(forgetful_encoder(name), texts) == [
        [*library_ids(name, t), 2] for t in texts
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_splits_text_at_word_boundaries(name):
    pre_tokens, _ = forgetful_encoder(name).split(
        pa.array(["one café two"], pa.large_string())
    )
    assert [pre_token.strip() for pre_token in pre_tokens.to_pylist()] == [
        "one",
        "café",
        "two",
    ]


def test_encodes_without_splitting_or_truncation_with_prepend_normalizer(tmp_path):
    config = json.loads(Path(get_tokenizer_path(TOKENIZERS[0])).read_text())
    config["normalizer"] = {"type": "Prepend", "prepend": "^"}
    tokenizer = Tokenizer.from_str(json.dumps(config))
    text = generate_text(0, 30)
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    tokenizer.enable_truncation(4)
    tokenizer.save(str(tmp_path / "marking.json"))
    assert encode(Encoder(str(tmp_path / "marking.json")), [text]) == [[*expected, 2]]


def test_rejects_unsupported_tokenizer_file_type():
    with pytest.raises(ValueError):
        Encoder("vocabulary.txt")


def test_chunks_by_byte_size_without_splitting_rows():
    texts = ["abc", None, "x" * 50, "", *["four"] * 20]
    chunks = [
        chunk.to_pylist()
        for _, chunk in iter_text_chunks([pa.record_batch({"text": texts})], 10)
    ]
    assert sum(chunks, []) == [text or "" for text in texts]
    assert all(len("".join(chunk[1:])) < 10 for chunk in chunks)
