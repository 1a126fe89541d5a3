"""Named queries on the text corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.user_functions import filter_rows, flat_map_rows, map_rows
from tallyhouse.operators.words import LONG_WORDS, SHORT_WORDS, START_WITH
from tallyhouse.parallelism import repartition_if_small
from tallyhouse.plans.datasets import JobWorkspace, load
from tallyhouse.plans.text import exports, line_functions, reports, streams
from tallyhouse.plans.text.running_counts import create_word_counts_table
from tallyhouse.sources.text_files import read_lines, read_outputs, write_whole_texts


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case-insensitive word counts for the corpus and export them as text."""
    lines, output_dir = _prepare_corpus_and_output(spark, data_dir)
    exports.export_word_counts(lines, output_dir)
    return exports.read_counts(spark, output_dir, "word")


def word_count_case_sensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case-sensitive word counts for the corpus and export them as text."""
    lines, output_dir = _prepare_corpus_and_output(spark, data_dir)
    exports.export_word_counts(lines, output_dir, lower=False)
    return exports.read_counts(spark, output_dir, "word")


def char_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the characters of the lowercased words and export the counts as text."""
    lines, output_dir = _prepare_corpus_and_output(spark, data_dir)
    exports.export_character_counts(lines, output_dir)
    return exports.read_counts(spark, output_dir, "ch")


def small_words_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every occurrence of a word of two to five characters."""
    lines, output_dir = _prepare_corpus_and_output(spark, data_dir)
    exports.export_small_words(lines, output_dir)
    return read_lines(spark, output_dir).toDF("word")


def word_routing_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export short words, long words and words starting with O to separate outputs."""
    lines, output_dir = _prepare_corpus_and_output(spark, data_dir)
    exports.export_routed_words(lines, output_dir)
    return read_outputs(spark, output_dir).toDF("tag", "word")


def line_lengths_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the length of every line."""
    lines, output_dir = _prepare_corpus_and_output(spark, data_dir)
    exports.export_line_lengths(lines, output_dir)
    return read_lines(spark, output_dir).select(
        F.col("line").cast("long").alias("line_length")
    )


def non_empty_lines_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus without its empty lines."""
    lines, output_dir = _prepare_corpus_and_output(spark, data_dir)
    exports.export_non_empty_lines(lines, output_dir)
    return read_lines(spark, output_dir)


def text_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded files line by line, handling LF, CR and CRLF line endings."""
    workspace = JobWorkspace(spark, data_dir)
    write_whole_texts(workspace.rows("text_files"), workspace.path("uploads"))
    return read_lines(spark, workspace.path("uploads"))


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per file."""
    return reports.get_most_frequent_words(_lines(spark, data_dir))


def vocabulary_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare word counts between the corpus and the documents dataset."""
    documents = load(spark, data_dir, "documents").select(F.col("text").alias("line"))
    return reports.compare_vocabularies(
        {
            "n_in_lines": _lines(spark, data_dir),
            "n_in_documents": repartition_if_small(documents),
        }
    )


def approx_vocabulary_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size per file and for the whole corpus."""
    return reports.estimate_vocabulary_sizes(_lines(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that make up at least 0.1% of the corpus, using a fixed-size sketch."""
    return reports.estimate_dominant_words(_lines(spark, data_dir))


def word_neighbour_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score keywords by running PageRank on the word adjacency graph."""
    return reports.rank_words(_lines(spark, data_dir))


def user_row_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for each non-empty line using Python filter and map functions."""
    non_empty_lines = filter_rows(
        _lines(spark, data_dir), line_functions.has_characters, ["line"]
    )
    return map_rows(
        non_empty_lines,
        line_functions.describe_line,
        ["line"],
        line_functions.LINE_DESCRIPTION_SCHEMA,
        keep=["line_id"],
    )


def user_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and route the words of each line using a Python function with tagged outputs."""
    outputs = flat_map_rows(
        _lines(spark, data_dir),
        line_functions.sort_out_words,
        ["line"],
        line_functions.NUMBERED_WORD_SCHEMA,
        keep=["line_id"],
        arguments={
            "short_length": exports.MAX_SHORT_WORD_LENGTH,
            "prefix": exports.PREFIX,
        },
        main=START_WITH,
        tags=[SHORT_WORDS, LONG_WORDS],
    )
    return outputs.rows.select("line_id", "word_no", "tag", "word")


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the corpus file by file, updating word counts incrementally."""
    workspace = JobWorkspace(spark, data_dir)
    counts = create_word_counts_table(spark, workspace.table("word_counts"))
    lines = workspace.line_stream("text_lines")
    streams.start_word_count(
        lines, counts, workspace.until_exhausted
    ).awaitTermination()
    return spark.table(counts.name)


def stream_word_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the corpus, route its words to three outputs, then count the words per output."""
    workspace = JobWorkspace(spark, data_dir)
    lines = workspace.line_stream("text_lines")
    output_dir = workspace.path("routed")
    streams.start_word_routing(
        lines, output_dir, workspace.until_exhausted
    ).awaitTermination()
    return (
        read_outputs(spark, output_dir)
        .groupBy("tag", "line")
        .count()
        .toDF("tag", "word", "n")
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(load(spark, data_dir, "text_lines"))


def _prepare_corpus_and_output(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, str]:
    """Return the corpus read from text files and an output directory for the export."""
    workspace = JobWorkspace(spark, data_dir)
    return read_lines(spark, workspace.files("text_lines")), workspace.path("output")
