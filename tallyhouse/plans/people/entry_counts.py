"""Running counts of people per entry hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import add_hours, floor_to_hour
from tallyhouse.streaming.sinks import StreamConfig, write_to_changelog
from tallyhouse.tables.changelog import Changelog


def count_by_entry_hour(people: DataFrame, late_after_hours: int = 1) -> DataFrame:
    """Count all rows (``n_rows``) and late-arriving rows (``n_late``) per ``entered_hour``."""
    is_late = F.col("received_at") > add_hours("entered_at", late_after_hours)
    return (
        people.filter(F.col("entered_at").isNotNull())
        .groupBy(floor_to_hour("entered_at").alias("entered_hour"))
        .agg(F.count("*").alias("n_rows"), F.count_if(is_late).alias("n_late"))
    )


def get_or_create_entry_counts_table(spark: SparkSession, name: str) -> Changelog:
    """Return the changelog table of hourly counts, creating it if it does not exist."""
    schema = "entered_hour timestamp, n_rows bigint, n_late bigint"
    return Changelog.create(spark, name, schema, ["entered_hour"])


def start_entry_counts_stream(
    people: DataFrame, sink: Changelog, config: StreamConfig
) -> StreamingQuery:
    """Stream updated hourly counts to ``sink``.

    There is no watermark, so late rows are never dropped. State grows by one small row per hour.
    """
    return write_to_changelog(count_by_entry_hour(people), sink, config)
