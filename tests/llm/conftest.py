from functools import cache

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.tokenizing import get_tokenizer_path
from tallyhouse.operators import joins


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return the sample document texts keyed by `doc_id`, in ascending ID order."""
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a full text to token IDs with the tokenizer's own library."""

    @cache
    def load_encoder(name):
        if name.endswith(".model"):
            return SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode
        tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids

    return lambda name, text: load_encoder(name)(text or "")


@pytest.fixture
def without_broadcasts(monkeypatch, configure, small_shards):
    """Force the shuffle joins used when intermediate results are too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
