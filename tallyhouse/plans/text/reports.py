"""Reports on the vocabulary of a corpus."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import words
from tallyhouse.operators.centrality import compute_pagerank
from tallyhouse.operators.keyed import count_per_key, top_per_key
from tallyhouse.operators.sketches import estimate_distinct, estimate_frequent_items
from tallyhouse.operators.words import count_words, extract_words, extract_bigrams


def get_most_frequent_words(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent lowercased words per ``file_name``, breaking ties by code point."""
    tokens = extract_words(lines, lower=True, keep=["file_name"])
    counts = count_per_key(tokens, "file_name", "word")
    top_words = top_per_key(counts, ["file_name"], [F.desc("n"), F.asc("word")], limit)
    return top_words.select("file_name", "place", "word", "n")


def compare_vocabularies(corpora: Mapping[str, DataFrame]) -> DataFrame:
    """Return case-sensitive counts of the words in any corpus, with one column per corpus.

    The counts are already partitioned by word, so the full outer join needs no extra shuffle.
    """
    counts = (
        lines.transform(count_words).withColumnRenamed("n", name)
        for name, lines in corpora.items()
    )
    return reduce(lambda left, right: left.join(right, "word", "full"), counts).fillna(
        0
    )


def estimate_vocabulary_sizes(lines: DataFrame) -> DataFrame:
    """Count total and approximate distinct lowercased words per ``file_name`` (null = all files)."""
    tokens = lines.select("file_name", F.explode_outer(words("line")).alias("word"))
    sizes = estimate_distinct(
        tokens.withColumn("word", F.lower("word")), "file_name", "word"
    )
    return sizes.withColumnRenamed("n", "n_words")


def estimate_dominant_words(lines: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Estimate counts for lowercased words with a relative frequency of at least ``min_support``."""
    return estimate_frequent_items(
        extract_words(lines, lower=True), "word", min_support
    )


def rank_words(lines: DataFrame, iterations: int = 10) -> DataFrame:
    """Score lowercased words by their PageRank in the word adjacency graph."""
    ranked = compute_pagerank(extract_bigrams(lines), iterations)
    return ranked.withColumnsRenamed({"node": "word", "degree": "n_neighbours"})
