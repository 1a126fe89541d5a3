"""Word-level transformations of a text column, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import characters, starts_with_ignoring_case, words
from tallyhouse.operators.keyed import count_per_key
from tallyhouse.operators.routing import TaggedOutputs, route

# Tags for the three word outputs.
SHORT_WORDS = "Short_Words"
LONG_WORDS = "Long_Words"
START_WITH = "Start_With"


def extract_words(
    lines: DataFrame,
    text: str = "line",
    *,
    lower: bool = False,
    keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``word`` occurrence, passing through the ``keep`` columns.

    Text is tokenized before lowercasing, since lowercasing can add combining marks.
    """
    tokens = lines.select(*keep, F.explode(words(text)).alias("word"))
    return tokens.withColumn("word", F.lower("word")) if lower else tokens


def count_words(
    lines: DataFrame, text: str = "line", *, lower: bool = False
) -> DataFrame:
    """Return each distinct ``word`` with its count ``n``. Can be passed to ``lines.transform``."""
    if lower and not lines.isStreaming:
        # Lowercasing distinct words is cheaper than lowercasing every occurrence, but needs a
        # second aggregation, which a streaming query that updates its result does not support.
        return merge_case_variants(count_words(lines, text))
    return count_per_key(extract_words(lines, text, lower=lower), "word")


def merge_case_variants(word_counts: DataFrame) -> DataFrame:
    """Sum the counts of words that differ only in case."""
    return word_counts.groupBy(F.lower("word").alias("word")).agg(F.sum("n").alias("n"))


def count_characters(word_counts: DataFrame) -> DataFrame:
    """Return each code point ``ch`` with its count ``n``, splitting each distinct word once."""
    weighted_chars = word_counts.select(F.explode(characters("word")).alias("ch"), "n")
    return weighted_chars.groupBy("ch").agg(F.sum("n").alias("n"))


def has_length_between(min_length: int, max_length: int) -> Column:
    """Check whether the length of ``word`` is within the inclusive bounds."""
    return F.length("word").between(min_length, max_length)


def build_word_routes(short_length: int, prefix: str) -> dict[str, Column]:
    """Build the routing condition on ``word`` for each of the three word outputs."""
    is_short = F.length("word") <= short_length
    return {
        SHORT_WORDS: is_short,
        LONG_WORDS: ~is_short,
        START_WITH: starts_with_ignoring_case("word", prefix),
    }


def route_words(lines: DataFrame, short_length: int, prefix: str) -> TaggedOutputs:
    """Route each word to the short or long output, and also to the prefix output if it matches."""
    return route(extract_words(lines), build_word_routes(short_length, prefix))


def extract_bigrams(lines: DataFrame, text: str = "line") -> DataFrame:
    """Return one lowercased (``word``, ``next_word``) row per pair of adjacent words in a line."""
    tokenized = lines.select(words(text).alias("words"))
    next_words = F.slice("words", 2, F.array_size("words"))
    bigrams = tokenized.select(F.inline(F.arrays_zip("words", next_words))).toDF(
        "word", "next_word"
    )
    return bigrams.filter(F.col("next_word").isNotNull()).select(
        F.lower("word").alias("word"), F.lower("next_word").alias("next_word")
    )
