"""Named queries on student marks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import sum_per_key
from tallyhouse.operators.unions import union_with_label
from tallyhouse.operators.user_aggregates import combine_globally, combine_per_key
from tallyhouse.plans.datasets import JobWorkspace, load
from tallyhouse.plans.marks import reports, streams
from tallyhouse.sources.json_lines import write_json_lines


def mean_mark_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of all marks."""
    return reports.compute_overall_mean(_load_marks(spark, data_dir))


def mean_mark_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each student's mean mark as JSON Lines and read the output back."""
    output_dir = JobWorkspace(spark, data_dir).path("student_means")
    write_json_lines(
        reports.compute_student_means(_load_marks(spark, data_dir)), output_dir
    )
    return spark.read.schema(reports.STUDENT_MEAN_SCHEMA).json(output_dir)


def marks_total_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact sum of each student's marks."""
    return sum_per_key(_load_marks(spark, data_dir), ["student"], "mark")


def marks_grouped_by_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all (subject, mark) pairs for each student."""
    return reports.format_marks_by_student(_load_marks(spark, data_dir))


def marks_split_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the marks by subject and export the first output, Maths."""
    outputs = reports.split_by_subject(_load_marks(spark, data_dir))
    write_json_lines(outputs[0], JobWorkspace(spark, data_dir).path("maths"))
    return outputs.rows


def subject_list_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the marks for each subject in an in-memory lookup list."""
    return reports.summarise_subjects(_load_marks(spark, data_dir))


def top_students_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten students per subject, along with the subject mean."""
    return reports.get_top_students(_load_marks(spark, data_dir))


def student_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign students to four clusters using k-means on their per-subject means."""
    return reports.cluster_students(_load_marks(spark, data_dir))


def user_mergeable_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall, per-subject and per-student means with a user-defined Python aggregate."""
    marks = _load_marks(spark, data_dir)
    overall_mean = combine_globally(marks, ["mark"], reports.MEAN_MARK_AGGREGATE)
    scope_dfs = {
        "all": overall_mean.select(F.lit(None).cast("string").alias("group_key"), "*")
    }
    for key in ("subject", "student"):
        means = combine_per_key(marks, [key], ["mark"], reports.MEAN_MARK_AGGREGATE)
        scope_dfs[key] = means.withColumnRenamed(key, "group_key")
    return union_with_label(scope_dfs, "scope")


def stream_mean_mark_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running mean per student from a stream of marks."""
    workspace = JobWorkspace(spark, data_dir)
    sink = streams.get_or_create_student_means_table(
        spark, workspace.table("student_means")
    )
    marks = workspace.row_stream("student_marks")
    streams.start_student_means_stream(
        marks, sink, workspace.until_exhausted
    ).awaitTermination()
    return spark.table(sink.name)


def _load_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "student_marks")
