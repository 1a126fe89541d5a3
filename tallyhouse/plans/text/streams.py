"""Structured Streaming jobs over lines of text."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.words import count_words, route_words
from tallyhouse.plans.text.exports import MAX_SHORT_WORD_LENGTH, PREFIX
from tallyhouse.streaming.sinks import (
    StreamConfig,
    append_to_outputs,
    write_to_changelog,
)
from tallyhouse.tables.changelog import Changelog


def start_word_count(
    lines: DataFrame, counts: Changelog, config: StreamConfig
) -> StreamingQuery:
    """Start a streaming query that maintains a table of lowercased word counts."""
    return write_to_changelog(count_words(lines, lower=True), counts, config)


def start_word_routing(
    lines: DataFrame,
    output_dir: str,
    config: StreamConfig,
    short_length: int = MAX_SHORT_WORD_LENGTH,
    prefix: str = PREFIX,
) -> StreamingQuery:
    """Append short words, long words and words starting with ``prefix`` to three text outputs."""
    return append_to_outputs(
        route_words(lines, short_length, prefix), output_dir, config, "word"
    )
