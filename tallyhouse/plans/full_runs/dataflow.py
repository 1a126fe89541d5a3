"""The dataflow job, which reads text, contacts and marks and writes twelve text outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import escape_line_ends
from tallyhouse.operators import words
from tallyhouse.operators.keyed import count_per_key
from tallyhouse.operators.routing import TaggedOutputs, route
from tallyhouse.operators.unions import union_all, union_with_label
from tallyhouse.plans.contacts.directory import build_directory, union_contacts
from tallyhouse.plans.marks.reports import (
    SUBJECTS,
    compute_overall_mean,
    split_by_subject,
    compute_student_means,
)
from tallyhouse.plans.text.exports import (
    MAX_SHORT_WORD_LENGTH,
    PREFIX,
    MIN_SMALL_WORD_LENGTH,
    format_count_line,
)
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.json_lines import to_json_line
from tallyhouse.sources.memory import from_rows
from tallyhouse.sources.text_files import read_lines, read_outputs, write_outputs

UNMATCHED_MARKS_OUTPUT = "set_aside_marks"
# Sentinel index for subjects that are null or not in SUBJECTS.
UNLISTED_SUBJECT_INDEX = -1


def run_dataflow(
    text_path: str,
    emails: DataFrame,
    phones: DataFrame,
    marks: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write each output to its own directory and return its ``output_name`` and ``n_lines``.

    All outputs use a single Spark write: they share shuffles, are committed together, and overwrite
    anything left in the output directory by an earlier or interrupted run. Marks that match no
    listed subject are saved for inspection in an additional directory, ``set_aside_marks``.
    """
    spark = marks.sparkSession
    if Folder(spark, output_dir).encloses(Folder(spark, text_path)):
        raise FileExistsError(f"Replacing {output_dir} would destroy the input")
    lines = read_lines(spark, text_path)
    word_outputs = _route_word_occurrences(lines)
    mark_outputs = _route_mark_lines(marks)
    directory = build_directory(union_contacts(emails, phones))
    summary_outputs = {
        **_build_word_summaries(lines),
        "person_info": _as_lines(directory, escape_line_ends("line")),
        **{
            name: _as_lines(df, to_json_line(df))
            for name, df in _build_mark_summaries(marks).items()
        },
    }
    tagged_dfs = [
        word_outputs.rows.toDF("tag", "line"),
        mark_outputs.rows,
        union_with_label(summary_outputs, "tag"),
    ]
    outputs = TaggedOutputs(
        union_all(tagged_dfs), "tag", [*word_outputs, *summary_outputs, *mark_outputs]
    )
    write_outputs(outputs, output_dir)

    reported_tags = from_rows(
        spark,
        [(name,) for name in outputs if name != UNMATCHED_MARKS_OUTPUT],
        "tag string",
    )
    line_counts = count_per_key(read_outputs(spark, output_dir), "tag")
    return (
        reported_tags.join(line_counts, "tag", "left")
        .fillna(0)
        .toDF("output_name", "n_lines")
    )


def _route_word_occurrences(lines: DataFrame) -> TaggedOutputs:
    routes = words.build_word_routes(MAX_SHORT_WORD_LENGTH, PREFIX)
    conditions = {
        "small_words": words.has_length_between(
            MIN_SMALL_WORD_LENGTH, MAX_SHORT_WORD_LENGTH
        ),
        "short_words": routes[words.SHORT_WORDS],
        "long_words": routes[words.LONG_WORDS],
        f"start_with_{PREFIX}": routes[words.START_WITH],
    }
    return route(words.extract_words(lines), conditions)


def _build_word_summaries(lines: DataFrame) -> dict[str, DataFrame]:
    """Count words once, then derive the lowercase and character counts from that result."""
    case_sensitive_counts = words.count_words(lines)
    lowercase_counts = words.merge_case_variants(case_sensitive_counts)
    return {
        "cased_word_count": _as_lines(case_sensitive_counts, format_count_line("word")),
        "word_count": _as_lines(lowercase_counts, format_count_line("word")),
        "char_count": _as_lines(
            words.count_characters(lowercase_counts), format_count_line("ch")
        ),
    }


def _build_mark_summaries(marks: DataFrame) -> dict[str, DataFrame]:
    return {
        "global_mean": compute_overall_mean(marks),
        "student_means": compute_student_means(marks),
    }


def _route_mark_lines(marks: DataFrame) -> TaggedOutputs:
    """Read and serialize each mark once, then fan it out to every output for its subject."""
    subjects_by_tag = _subjects_by_output(marks.sparkSession)
    tags_by_subject = (
        union_with_label(subjects_by_tag, "tag")
        .groupBy("number")
        .agg(F.collect_list("tag").alias("tags"))
    )
    subject_index = F.coalesce("output_index", F.lit(UNLISTED_SUBJECT_INDEX)).alias(
        "number"
    )
    lines = split_by_subject(marks).rows.select(
        subject_index, to_json_line(marks).alias("line")
    )
    # The broadcast side has one row per listed subject, and one for all others.
    tagged_lines = lines.join(F.broadcast(tags_by_subject), "number").select(
        F.explode("tags").alias("tag"), "line"
    )
    return TaggedOutputs(tagged_lines, "tag", list(subjects_by_tag))


def _subjects_by_output(spark: SparkSession) -> dict[str, DataFrame]:
    """Map each output to its subjects, one row per emitted copy, keyed by split index ``number``.

    Split indices 0, 1 and 2 are Maths, Physics and Chemistry.
    """
    indexed_subjects = [*enumerate(SUBJECTS), (UNLISTED_SUBJECT_INDEX, None)]
    subjects = from_rows(spark, indexed_subjects, "number int, subject string")
    by_subject = split_by_subject(subjects)
    return {
        "maths_students": by_subject[0],
        "merged_marks": union_all([by_subject.together(0, 1, 2), subjects]),
        UNMATCHED_MARKS_OUTPUT: by_subject.set_aside,
    }


def _as_lines(rows: DataFrame, line_expr: Column) -> DataFrame:
    return rows.select(line_expr.alias("line"))
