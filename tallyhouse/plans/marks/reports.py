"""Reports on ``marks``, a DataFrame with ``student``, ``subject`` and ``mark`` columns.

Aggregations ignore null marks, and the mean of a group with no marks is 0.0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import exact_mean, exact_sum, safe_mean
from tallyhouse.functions.text import shown
from tallyhouse.operators.gathering import cogroup_as_text, group_by_key, key_by
from tallyhouse.operators.keyed import global_mean, mean_per_key, top_per_key
from tallyhouse.operators.learning import fit_kmeans
from tallyhouse.operators.routing import TaggedOutputs, split_by_category
from tallyhouse.operators.unions import union_all
from tallyhouse.operators.user_aggregates import Aggregate
from tallyhouse.sources.json_lines import write_json_lines
from tallyhouse.sources.memory import from_rows
from tallyhouse.workspace import Workspace

# Curriculum subjects, in output index order.
SUBJECTS = ("Maths", "Physics", "Chemistry", "Biology")

MEAN_COLUMN_RENAMES = {"n": "n_marks", "mean": "mean_mark"}
STUDENT_MEAN_SCHEMA = "student string, n_marks bigint, mean_mark double"

# User-defined Python aggregate for the mean mark, with a (count, sum) accumulator.
MEAN_MARK_AGGREGATE = Aggregate(
    create=lambda: (0, 0),
    add=lambda acc, mark: acc if mark is None else (acc[0] + 1, acc[1] + mark),
    merge=lambda left, right: (left[0] + right[0], left[1] + right[1]),
    finish=lambda acc: (acc[0], acc[1] / max(acc[0], 1)),
    schema="n_marks bigint, mean_mark double",
)


def compute_overall_mean(marks: DataFrame) -> DataFrame:
    """Return a single row with the overall ``n_marks`` and ``mean_mark``."""
    return global_mean(marks, "mark").withColumnsRenamed(MEAN_COLUMN_RENAMES)


def compute_student_means(marks: DataFrame) -> DataFrame:
    """Return ``n_marks`` and ``mean_mark`` for each student."""
    return mean_per_key(marks, ["student"], "mark").withColumnsRenamed(
        MEAN_COLUMN_RENAMES
    )


def split_by_subject(
    marks: DataFrame, subjects: Sequence[str] = SUBJECTS, *, strict: bool = False
) -> TaggedOutputs:
    """Split marks into one output per listed subject.

    Unmatched rows are kept separately, or fail the job if ``strict`` is set.
    """
    return split_by_category(marks, "subject", subjects, strict=strict)


def export_merged(dfs: Sequence[DataFrame], output_dir: str) -> None:
    """Union the marks DataFrames, keeping duplicates, and write the result as JSON Lines."""
    write_json_lines(union_all(dfs), output_dir)


def collect_marks_by_student(marks: DataFrame) -> DataFrame:
    """Collect each student's (subject, mark) pairs into a sorted ``pairs`` array."""
    return group_by_key(key_by(marks, "student", "subject", "mark")).toDF(
        "student", "pairs"
    )


def format_marks_by_student(marks: DataFrame) -> DataFrame:
    """Group marks like ``collect_marks_by_student``, but format ``pairs`` as a string.

    The format is ``Biology=7;Maths=64``, and ``n_pairs`` holds the number of pairs.
    """

    def format_pair(pair: Column) -> Column:
        return F.concat_ws("=", shown(pair["subject"]), shown(pair["mark"]))

    pairs = key_by(marks, "student", "subject", "mark")
    formatted_df = cogroup_as_text(
        {"pairs": pairs}, format_pair, ";", shuffle_once=True
    )
    return formatted_df.withColumnRenamed("key", "student")


def summarise_subjects(
    marks: DataFrame, subjects: Sequence[str] = SUBJECTS
) -> DataFrame:
    """Return the index, row count and mean mark for each listed subject."""
    lookup = from_rows(
        marks.sparkSession, enumerate(subjects), "subject_index int, subject string"
    )
    subject_stats = (
        marks.filter(F.col("subject").isin(list(subjects)))
        .groupBy("subject")
        .agg(F.count("*").alias("n_rows"), exact_mean(F.col("mark")).alias("mean_mark"))
    )
    # Safe to broadcast: at most one row per listed subject.
    summary = lookup.join(F.broadcast(subject_stats), "subject", "left").fillna(0)
    return summary.select("subject_index", "subject", "n_rows", "mean_mark")


def get_top_students(
    marks: DataFrame, subjects: Sequence[str] = SUBJECTS, limit: int = 10
) -> DataFrame:
    """Return the top students by mean mark in each listed subject, along with the subject mean."""
    totals = (
        marks.filter(F.col("subject").isin(list(subjects)) & F.col("mark").isNotNull())
        .groupBy("subject", "student")
        .agg(exact_sum(F.col("mark")).alias("total"), F.count("*").alias("n"))
    )
    subject_means = totals.groupBy("subject").agg(
        safe_mean(F.sum("total"), F.sum("n")).alias("subject_mean")
    )
    # Rank null students last and filter them out afterwards, so both uses of totals share one
    # scan and one shuffle.
    top_students = top_per_key(
        totals.withColumn("mean_mark", safe_mean(F.col("total"), F.col("n"))),
        ["subject"],
        [F.isnull("student"), F.desc("mean_mark"), F.asc("student")],
        limit,
    ).filter(F.col("student").isNotNull())
    # Safe to broadcast: at most one row per listed subject.
    return top_students.join(F.broadcast(subject_means), "subject").select(
        "subject", "place", "student", "mean_mark", "subject_mean"
    )


def cluster_students(
    marks: DataFrame, subjects: Sequence[str] = SUBJECTS, n_clusters: int = 4
) -> DataFrame:
    """Return subject means and a k-means ``cluster_no`` for students with marks in all subjects."""
    means = {}
    for subject in subjects:
        mark = F.when(F.col("subject") == subject, F.col("mark"))
        means[subject.lower()] = F.when(F.count(mark) > 0, exact_mean(mark))
    features = Workspace(marks.sparkSession).materialize(
        marks.filter(
            F.col("subject").isin(list(subjects)) & F.col("student").isNotNull()
        )
        .groupBy("student")
        .agg(*(mean.alias(name) for name, mean in means.items()))
        .dropna()
    )
    return features.withColumn(
        "cluster_no", fit_kmeans(features, list(means), n_clusters)
    )
