"""Corpus-wide removal of exact and near-duplicate lines.

Near duplicates are found using the segment partitioning of Li et al., "PASS-JOIN" (2011). If a line
is split into k + 1 segments, any line within k edits must contain one segment unchanged at nearly
the same position. Each distinct line is therefore indexed by its segments, and a few of its
substrings probe the index for lines of equal or slightly shorter length. Candidates are verified by
edit distance. Implemented in pure Spark SQL; only the text of candidate lines is shuffled.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.binding import let
from tallyhouse.llm.documents import (
    select_keyed_texts,
    unnest_rows,
    join_document_results,
)
from tallyhouse.llm.edit_distance import bounded_edit_distance
from tallyhouse.operators.joins import lookup_with_auto_broadcast
from tallyhouse.workspace import Workspace

TRIM_CHARS = " \t\r"
LINES_PER_BLOCK = 512
NUM_SKETCHES = 3
# A single edit removes at most two character bigrams and adds at most two.
BIT_FLIPS_PER_EDIT = 4


def remove_duplicate_lines(
    documents: DataFrame, max_edits: int = 2, least_chars: int = 30
) -> DataFrame:
    """Deduplicate the lines in ``text`` and add ``n_lines`` (original count) and ``n_removed``.

    A line is removed if an earlier line (ordered by ``doc_id``, then line number) is identical, or
    if both have at least ``least_chars`` code points and differ by at most ``max_edits``
    insertions, deletions or substitutions. Lines are split on LF and compared after trimming
    spaces, tabs and CR. Blank lines are always kept, and lines can be any length.

    Null text remains null and has zero lines; empty text has one blank line. Null IDs sort first,
    and different texts with the same ID are ordered by hash. Rows with the same ID and text are
    treated as one document and get the same result. Existing ``n_lines`` and ``n_removed`` columns
    are overwritten and all other columns are preserved. Empty input produces empty output.
    """
    joined = join_document_results(
        documents, find_duplicate_lines(documents, max_edits, least_chars)
    )
    return unnest_rows(
        joined,
        text=_deduplicated_text(),
        n_lines=F.zeroifnull(F.array_size(F.split("row.text", "\n"))).cast("bigint"),
        n_removed=F.zeroifnull(F.array_size("repeated")).cast("bigint"),
    )


def remove_duplicate_lines_and_drop_emptied(
    documents: DataFrame, max_edits: int = 2, least_chars: int = 30
) -> DataFrame:
    """Like ``remove_duplicate_lines``, but add no columns and drop rows that become blank."""
    joined = join_document_results(
        documents, find_duplicate_lines(documents, max_edits, least_chars)
    )
    should_keep = F.col("repeated").isNull() | (
        F.btrim(_deduplicated_text(), F.lit(TRIM_CHARS + "\n")) != ""
    )
    return unnest_rows(joined.filter(should_keep), text=_deduplicated_text())


def find_duplicate_lines(
    documents: DataFrame, max_edits: int, least_chars: int
) -> DataFrame:
    """Return zero-based duplicate line numbers (``repeated``) per affected ``document`` key."""
    if not 0 <= max_edits < least_chars:
        raise ValueError("Lines must be longer than the number of edits")
    spark = documents.sparkSession
    lines = _lines(documents)
    with Workspace(spark, "lines") as scratch:
        segment_keys = F.when(F.col("n_chars") >= least_chars, _segment_keys(max_edits))
        distinct_lines = scratch.materialize(
            lines.select("line_hash", "place", segment_keys.alias("keys"))
            .groupBy("line_hash.high", "line_hash.low")
            .agg(F.min("place"), F.count("*"), F.first("keys"))
            .toDF("high", "low", "first", "copies", "keys")
        )
        near_duplicates = _find_near_duplicates(
            _find_key_collisions(lines, distinct_lines, max_edits, scratch), max_edits
        )
        duplicate_positions = (
            _find_exact_duplicates(lines, distinct_lines)
            .union(near_duplicates)
            .select("place.*")
        )
        duplicates_by_doc = duplicate_positions.groupBy("document").agg(
            F.collect_set("line_no").alias("repeated")
        )
        return Workspace(spark, "repeats").materialize(duplicates_by_doc)


def _lines(documents: DataFrame) -> DataFrame:
    """Return non-blank lines with their position (``place``) and a 128-bit ``line_hash``."""
    numbered_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    lines = select_keyed_texts(documents).select("document", numbered_lines)
    trimmed_lines = lines.select(
        F.struct("document", "line_no").alias("place"),
        F.btrim("line", F.lit(TRIM_CHARS)).alias("line"),
    )
    hash_parts = F.xxhash64("line").alias("high"), F.xxhash64(F.lit(1), "line").alias(
        "low"
    )
    return trimmed_lines.filter(F.col("line") != "").select(
        "*", F.struct(*hash_parts).alias("line_hash"), F.length("line").alias("n_chars")
    )


def _segment_keys(max_edits: int) -> Column:
    """Build a line's index keys, then its probe keys, as hashes of (length, segment number, text).

    In a matching line that is ``length_diff`` longer, some unchanged segment has no more edits on
    either side than it has segments on that side, so only a few shifts need to be probed.
    """

    def build_key(length_diff: int, segment: int, shift: int) -> Column:
        length = F.col("n_chars").cast("bigint") - length_diff
        start, stop = (
            (length * n / (max_edits + 1)).cast("int") for n in (segment, segment + 1)
        )
        text = F.substring("line", start + (shift + 1), stop - start)
        return F.xxhash64(length, F.lit(segment), text)

    index_keys = [build_key(0, segment, 0) for segment in range(max_edits + 1)]
    probe_keys = [
        build_key(length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment and (length_diff or shift)
    ]
    return F.array(*index_keys, *probe_keys)


def _find_exact_duplicates(lines: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    line_hash = F.struct("high", "low").alias("line_hash")
    duplicate_hashes = distinct_lines.filter("copies > 1").select(line_hash, "first")
    occurrences = lookup_with_auto_broadcast(
        lines.select("line_hash", "place"), duplicate_hashes, "line_hash"
    )
    return occurrences.filter(F.col("place") != F.col("first")).select("place")


def _find_key_collisions(
    lines: DataFrame, distinct_lines: DataFrame, max_edits: int, scratch: Workspace
) -> DataFrame:
    """Return a row per distinct line and indexed ``key``, for keys shared by ``n`` >= 2 lines."""
    postings = distinct_lines.select(
        F.col("first").alias("place"), F.posexplode("keys")
    ).select(
        "place",
        F.col("col").alias("key"),
        (F.col("pos") <= max_edits).alias("is_indexed"),
    )
    key_counts = postings.groupBy("key").agg(
        F.count("*").alias("n"), F.max("is_indexed").alias("any")
    )
    shared_keys = scratch.materialize(
        key_counts.filter((F.col("n") > 1) & F.col("any")).select("key", "n")
    )
    postings_by_line = scratch.materialize(
        lookup_with_auto_broadcast(postings, shared_keys, "key")
        .groupBy("place")
        .agg(F.collect_list(F.struct("key", "is_indexed", "n")).alias("postings"))
    )
    candidates = scratch.materialize(
        lookup_with_auto_broadcast(
            lines.select("place", "line"), postings_by_line, "place"
        )
        .dropDuplicates(["place"])
        .withColumn("sketches", _bigram_parity_sketches(F.col("line")))
    )
    return candidates.select("place", "line", "sketches.*", F.inline("postings"))


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of lines within ``max_edits`` of an earlier line that shares a key.

    The semi-join stops at each line's first match and never materializes pairs. To handle skew,
    lines with a hot key are split into blocks, and each pair of blocks gets its own join key.
    """
    n_blocks = F.ceil(F.col("n") / LINES_PER_BLOCK)
    salted_lines = candidates.withColumn(
        "block", F.pmod(F.xxhash64("place"), n_blocks)
    ).withColumn("visits", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    earlier_lines = salted_lines.toDF(
        *(f"earlier_{name}" for name in salted_lines.columns)
    )
    hamming_distances = (
        F.bit_count(F.col(f"sketch_{n}").bitwiseXOR(F.col(f"earlier_sketch_{n}")))
        for n in range(NUM_SKETCHES)
    )
    join_conditions = [
        F.expr(
            "key = earlier_key AND block = earlier_visits AND visits = earlier_block"
        ),
        F.expr("is_indexed OR earlier_is_indexed"),
        *(distance <= BIT_FLIPS_PER_EDIT * max_edits for distance in hamming_distances),
        F.expr("earlier_place < place"),
        bounded_edit_distance(F.col("line"), F.col("earlier_line"), max_edits)
        <= max_edits,
    ]
    return salted_lines.join(
        earlier_lines.hint("merge"), reduce(and_, join_conditions), "semi"
    ).select("place")


def _bigram_parity_sketches(line: Column) -> Column:
    """Build 64-bit parity sketches in which each character bigram toggles the bit it hashes to.

    Thousands of lines from the same template can share a segment. Comparing sketches prunes most of
    these candidates in nanoseconds, with no false negatives.
    """

    def to_struct(sketches: list[Column]) -> Column:
        return F.struct(
            *(sketch.alias(f"sketch_{n}") for n, sketch in enumerate(sketches))
        )

    def toggle_bits(sketches: Column, bigram_hash: Column) -> Column:
        # shiftleft uses only the lowest six bits of the shift amount, so no mask is needed.
        bits = [
            F.call_function("shiftleft", one, F.shiftright(bigram_hash, 6 * n))
            for n in sketch_indices
        ]
        return to_struct(
            [sketches[f"sketch_{n}"].bitwiseXOR(bits[n]) for n in sketch_indices]
        )

    def hash_bigrams(chars: Column) -> Column:
        next_chars = F.slice(chars, 2, F.size(chars))
        return F.zip_with(
            chars, next_chars, lambda first, second: F.hash(first, second)
        )

    one = F.lit(1).cast("bigint")
    sketch_indices = range(NUM_SKETCHES)
    return F.aggregate(
        let(F.split(line, ""), hash_bigrams),
        to_struct([one - 1] * NUM_SKETCHES),
        toggle_bits,
    )


def _deduplicated_text() -> Column:
    def remove_duplicates(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "repeated"
        )
        return F.array_join(
            F.transform(retained_indices, lambda line_no: lines[line_no]), "\n"
        )

    text = F.col("row.text")
    return F.when(F.isnull("repeated"), text).otherwise(
        let(F.split(text, "\n"), remove_duplicates)
    )
