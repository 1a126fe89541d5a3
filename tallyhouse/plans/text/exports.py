"""Text file export jobs. Each job overwrites any existing output in its directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.words import (
    count_characters,
    count_words,
    extract_words,
    has_length_between,
    route_words,
)
from tallyhouse.sources.text_files import read_lines, write_lines, write_outputs

MIN_SMALL_WORD_LENGTH = 2
MAX_SHORT_WORD_LENGTH = 5
PREFIX = "O"


def format_count_line(item_col: str) -> Column:
    """Format ``item_col`` and its count ``n`` as a tab-separated line."""
    return F.concat_ws("\t", item_col, F.col("n").cast("string"))


def read_counts(spark: SparkSession, input_dir: str, item_col: str) -> DataFrame:
    """Read exported counts into the columns ``item_col`` and ``n``."""
    return read_lines(spark, input_dir).select(
        F.substring_index("line", "\t", 1).alias(item_col),
        F.substring_index("line", "\t", -1).cast("long").alias("n"),
    )


def export_word_counts(
    lines: DataFrame, output_dir: str, *, lower: bool = True
) -> None:
    """Write each distinct word with its count, lowercasing first if ``lower`` is set."""
    write_lines(
        lines.transform(count_words, lower=lower), output_dir, format_count_line("word")
    )


def export_character_counts(lines: DataFrame, output_dir: str) -> None:
    """Write each character of the lowercased words with its count."""
    write_lines(
        count_characters(count_words(lines, lower=True)),
        output_dir,
        format_count_line("ch"),
    )


def export_small_words(
    lines: DataFrame,
    output_dir: str,
    min_length: int = MIN_SMALL_WORD_LENGTH,
    max_length: int = MAX_SHORT_WORD_LENGTH,
) -> None:
    """Write every occurrence of a word with ``min_length`` to ``max_length`` characters."""
    write_lines(
        extract_words(lines).filter(has_length_between(min_length, max_length)),
        output_dir,
        "word",
    )


def export_routed_words(
    lines: DataFrame,
    output_dir: str,
    short_length: int = MAX_SHORT_WORD_LENGTH,
    prefix: str = PREFIX,
) -> None:
    """Write short words, long words and words starting with ``prefix`` to separate directories."""
    write_outputs(route_words(lines, short_length, prefix), output_dir, "word")


def export_line_lengths(lines: DataFrame, output_dir: str) -> None:
    """Write the length of each line in code points."""
    write_lines(lines, output_dir, F.length("line"))


def export_non_empty_lines(lines: DataFrame, output_dir: str) -> None:
    """Write all non-empty lines, including whitespace-only lines."""
    write_lines(lines.filter(F.col("line") != ""), output_dir)
