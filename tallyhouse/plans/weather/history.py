"""Weather history that ingests batches from all sources and maintains a monthly summary.

One whole reading is kept per station and date. Source priority is inserts, then JSON, then CSV.
Ties are broken by latest ``sent_at`` then highest row ID for inserts, and highest line ID for files.
"""

from dataclasses import dataclass
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import calendar_date
from tallyhouse.operators.joins import semi_join
from tallyhouse.operators.keyed import latest_per_key
from tallyhouse.parallelism import run_concurrently
from tallyhouse.plans.datasets import WEATHER_SCHEMA
from tallyhouse.plans.weather.current import STATION_DAY_KEYS, clean_temperature
from tallyhouse.schemas import as_struct
from tallyhouse.sources.csv_lines import check_csv_lines
from tallyhouse.sources.json_lines import check_json_lines
from tallyhouse.tables.catalog import Table, create_table
from tallyhouse.tables.changelog import Changelog
from tallyhouse.tables.layout import BY_LOAD, Days, Layout
from tallyhouse.tables.reads import collect_partition_values, read_partitions
from tallyhouse.tables.rewrites import upsert_deduplicated
from tallyhouse.tables.writes import append_new_rows
from tallyhouse.workspace import Workspace

# Sources in ascending order of priority.
Source = Literal["csv", "json", "inserts"]
LINE_VALIDATORS = {"csv": check_csv_lines, "json": check_json_lines}

RECENCY_COLUMNS = ("trust", "sent_at", "serial")
STATION_MONTH_KEYS = ("station_number", "year", "month")
HISTORY_COLUMNS = (
    "station_number bigint, reading_date date, source string, trust int, sent_at timestamp, "
    "serial bigint, max_temperature double, min_temperature double, rain boolean, snow boolean"
)
SUMMARY_COLUMNS = (
    "station_number bigint, year bigint, month bigint, n_days bigint, n_from_files bigint, "
    "rain_days bigint, snow_days bigint, mean_max double, highest double, lowest double"
)
QUARANTINE_COLUMNS = (
    "entry string, source string, serial bigint, problem string, content string"
)


@dataclass(frozen=True)
class WeatherHistory:
    """The deduplicated readings table, the ``NAME_summary`` view and ``NAME_quarantine``."""

    readings: Table
    summary: Changelog
    quarantine: Table

    @classmethod
    def create(
        cls, spark: SparkSession, name: str, partition_days: int = 7
    ) -> "WeatherHistory":
        """Open the history, creating any missing tables."""
        layout = Layout(Days("reading_date", width=partition_days))
        return cls(
            create_table(spark, name, HISTORY_COLUMNS, layout),
            Changelog.create(
                spark, f"{name}_summary", SUMMARY_COLUMNS, STATION_MONTH_KEYS
            ),
            create_table(spark, f"{name}_quarantine", QUARANTINE_COLUMNS, BY_LOAD),
        )

    def refresh(self, source: Source, batch_df: DataFrame) -> None:
        """Ingest a batch of row inserts, or of ``line_id`` and ``line`` rows from JSON or CSV files.

        The batch is read once. The summary is recomputed for every month in the batch, even if no
        readings changed, so a retry recovers from a failure between the readings and summary writes.
        """
        with Workspace(self.readings.spark, "delivery") as workspace:
            keys = [*STATION_DAY_KEYS, "entry"]
            deduped_df = workspace.materialize(
                latest_per_key(
                    _validate_delivery(source, batch_df), keys, RECENCY_COLUMNS
                )
            )
            valid_df = deduped_df.filter("problem IS NULL")
            invalid_df = deduped_df.filter("problem IS NOT NULL")
            run_concurrently(
                self.readings.spark,
                lambda: upsert_deduplicated(
                    self.readings, valid_df, STATION_DAY_KEYS, RECENCY_COLUMNS
                ),
                lambda: append_new_rows(self.quarantine, invalid_df, "entry"),
            )
            months = workspace.materialize(
                _with_month(valid_df).select(*STATION_MONTH_KEYS).distinct()
            )
            summary_df = _summarise_months(
                semi_join(_with_month(self._readings_around(months)), months)
            )
            changed_df = workspace.materialize(
                summary_df.subtract(self.summary.current(months))
            )
            if changed_df.isEmpty():
                self.summary.publish()
            else:
                self.summary.record_changes(self.summary.next_step(), changed_df)

    def _readings_around(self, months: DataFrame) -> DataFrame:
        """Read only the partitions of the readings table that overlap the given months."""
        partitioning = self.readings.layout.partitioning
        month_starts = months.select(
            F.make_date("year", "month", F.lit(1)).alias("first")
        ).distinct()
        days = month_starts.select(
            F.explode(F.sequence("first", F.last_day("first"))).alias("day")
        )
        partition_col = partitioning.partition_of(F.col("day")).alias(
            partitioning.partition_field.name
        )
        return read_partitions(
            self.readings,
            collect_partition_values(self.readings, days.select(partition_col)),
        )


def _validate_delivery(source: Source, batch_df: DataFrame) -> DataFrame:
    """Normalise a batch to a common schema, setting ``problem`` and ``entry`` on invalid rows."""
    if source == "inserts":
        records = batch_df.select(
            F.col("row_id").alias("serial"),
            "sent_at",
            F.struct(*as_struct(WEATHER_SCHEMA).names).alias("record"),
            *(F.lit(None).cast("string").alias(name) for name in ("line", "problem")),
        )
    else:
        null_sent_at = F.lit(None).cast("timestamp").alias("sent_at")
        lines = batch_df.select(F.col("line_id").alias("serial"), null_sent_at, "line")
        parsed_df = LINE_VALIDATORS[source](lines, WEATHER_SCHEMA).rows
        records = parsed_df.filter("record IS NOT NULL OR problem IS NOT NULL")
    date = calendar_date(*(F.col("record")[name] for name in ("year", "month", "day")))
    error_reason = F.coalesce(
        "problem",
        F.when(F.isnull("record.station_number"), "no station").when(
            date.isNull(), "no real date"
        ),
    )
    content = F.when(error_reason.isNotNull(), F.coalesce("line", F.to_json("record")))
    quarantine_key = F.concat(
        F.concat_ws(":", "source", "serial"), F.lit(":"), F.md5("content")
    )
    return records.select(
        "record.*",
        date.alias("reading_date"),
        F.lit(source).alias("source"),
        F.lit(get_args(Source).index(source)).alias("trust"),
        "sent_at",
        "serial",
        error_reason.alias("problem"),
        content.alias("content"),
    ).withColumn("entry", quarantine_key)


def _with_month(readings: DataFrame) -> DataFrame:
    date_parts = {"year": F.year("reading_date"), "month": F.month("reading_date")}
    return readings.withColumns(
        {name: part.cast("bigint") for name, part in date_parts.items()}
    )


def _summarise_months(readings: DataFrame) -> DataFrame:
    max_temp = clean_temperature("max_temperature")
    # Sum in sorted order so the floating-point mean is bit-for-bit identical across runs.
    total = F.aggregate(
        F.sort_array(F.collect_list(max_temp)), F.lit(0.0), lambda acc, x: acc + x
    )
    return readings.groupBy(*STATION_MONTH_KEYS).agg(
        F.count("*").alias("n_days"),
        F.count_if(F.col("source") != "inserts").alias("n_from_files"),
        F.count_if("rain").alias("rain_days"),
        F.count_if("snow").alias("snow_days"),
        F.try_divide(total, F.count(max_temp)).alias("mean_max"),
        F.max(max_temp).alias("highest"),
        F.min(clean_temperature("min_temperature")).alias("lowest"),
    )
