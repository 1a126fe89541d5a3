"""Streaming aggregation of the mean mark per student."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.marks.reports import STUDENT_MEAN_SCHEMA, compute_student_means
from tallyhouse.streaming.sinks import StreamConfig, write_to_changelog
from tallyhouse.tables.changelog import Changelog


def get_or_create_student_means_table(spark: SparkSession, name: str) -> Changelog:
    """Return the changelog table of student means, creating it if it does not exist."""
    return Changelog.create(spark, name, STUDENT_MEAN_SCHEMA, ["student"])


def start_student_means_stream(
    marks: DataFrame, sink: Changelog, config: StreamConfig
) -> StreamingQuery:
    """Stream updated means to ``sink``. State holds one exact sum and one count per student."""
    return write_to_changelog(compute_student_means(marks), sink, config)
