"""Latest reading per station and day, by ``sent_at`` with ties broken by highest ``row_id``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import calendar_date
from tallyhouse.operators.keyed import latest_per_key
from tallyhouse.operators.skew import BusyKeys
from tallyhouse.parallelism import run_concurrently
from tallyhouse.plans.datasets import WEATHER_SCHEMA
from tallyhouse.tables.catalog import Table, create_table
from tallyhouse.tables.layout import BY_LOAD, Days, Layout
from tallyhouse.tables.rewrites import upsert_deduplicated
from tallyhouse.tables.writes import append_new_rows
from tallyhouse.workspace import Workspace

STATION_DAY_KEYS = ("station_number", "reading_date")
STATION_MONTH_KEYS = ("station_number", "year", "month")
RECENCY_COLUMNS = ("sent_at", "row_id")
SENT_COLUMNS = f"row_id bigint, sent_at timestamp, {WEATHER_SCHEMA}"
CURRENT_COLUMNS = (
    "station_number bigint, reading_date date, row_id bigint, sent_at timestamp, "
    "max_temperature double, min_temperature double, rain boolean, snow boolean"
)
# Degrees Fahrenheit. Stations send the sentinel value 9999.9 for a missing temperature.
VALID_TEMPERATURE_RANGE = (-150, 150)


def clean_temperature(col_name: str) -> Column:
    """Replace out-of-range values in a temperature column with null."""
    return F.when(F.col(col_name).between(*VALID_TEMPERATURE_RANGE), F.col(col_name))


def split_by_validity(inserts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(valid, invalid)``. Valid rows have a station and a valid ``reading_date``."""
    dated_df = _with_reading_date(inserts)
    return dated_df.filter(_is_valid_reading()), dated_df.filter(
        ~_is_valid_reading()
    ).drop("reading_date")


@dataclass(frozen=True)
class CurrentReadings:
    """The table of current readings, and ``NAME_quarantine`` for rows without a station or date."""

    table: Table
    quarantine: Table

    @classmethod
    def create(
        cls, spark: SparkSession, name: str, partition_days: int = 7
    ) -> "CurrentReadings":
        """Open both tables, creating them if they are missing.

        A merge rewrites every affected partition, so prefer daily partitions for large tables.
        """
        layout = Layout(Days("reading_date", width=partition_days))
        return cls(
            create_table(spark, name, CURRENT_COLUMNS, layout),
            create_table(spark, f"{name}_quarantine", SENT_COLUMNS, BY_LOAD),
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert late, re-sent and corrected rows. An older row never overwrites a newer one."""
        spark = batch_df.sparkSession
        # Invalid rows are also keyed by row ID, so one deduplication pass serves both tables.
        keyed_df = _with_reading_date(batch_df).withColumn(
            "unusable_id", F.when(~_is_valid_reading(), F.col("row_id"))
        )
        with Workspace(spark, "delivery") as workspace:
            deduped_df = latest_per_key(
                keyed_df, [*STATION_DAY_KEYS, "unusable_id"], RECENCY_COLUMNS
            )
            valid_df, invalid_df = split_by_validity(workspace.materialize(deduped_df))
            run_concurrently(
                spark,
                lambda: upsert_deduplicated(
                    self.table, valid_df, STATION_DAY_KEYS, RECENCY_COLUMNS
                ),
                lambda: append_new_rows(self.quarantine, invalid_df, "row_id"),
            )


def summarise_months(inserts: DataFrame) -> DataFrame:
    """Aggregate the latest readings by station and month, ignoring out-of-range temperatures."""
    aggregates = {
        "n_days": F.count("*"),
        "mean_max": F.avg(clean_temperature("max_temperature")),
        "highest": F.max(clean_temperature("max_temperature")),
        "lowest": F.min(clean_temperature("min_temperature")),
        "rain_days": F.count_if("rain"),
        "snow_days": F.count_if("snow"),
    }
    # The input is already sorted, so a window buffers one month at a time; groupBy would hold all.
    month_window = Window.partitionBy(*STATION_MONTH_KEYS)
    monthly_cols = {name: agg.over(month_window) for name, agg in aggregates.items()}
    return (
        _get_current_readings_by_month(inserts)
        .withColumns({**monthly_cols, "first_day": F.min("day").over(month_window)})
        .filter(F.col("day") == F.col("first_day"))
        .select(*STATION_MONTH_KEYS, *aggregates)
    )


def _get_current_readings_by_month(inserts: DataFrame) -> DataFrame:
    """Return the latest readings, partitioned by station and month in a single shuffle."""
    keyed_df = inserts.withColumn("station_month", F.struct(*STATION_MONTH_KEYS))
    dedup_keys = (*STATION_MONTH_KEYS, "day")
    hot_keys = BusyKeys.of(keyed_df, "station_month")
    valid_df, _ = split_by_validity(keyed_df.filter(~hot_keys.is_busy))
    if hot_keys:
        # Reduce skewed months to one row per day before repartitioning, to avoid overloading a task.
        skewed_df, _ = split_by_validity(keyed_df.filter(hot_keys.is_busy))
        valid_df = valid_df.unionByName(
            latest_per_key(skewed_df, dedup_keys, RECENCY_COLUMNS)
        )
    return latest_per_key(
        valid_df.repartition(*STATION_MONTH_KEYS), dedup_keys, RECENCY_COLUMNS
    )


def _with_reading_date(inserts: DataFrame) -> DataFrame:
    return inserts.withColumn(
        "reading_date", calendar_date(*map(F.col, ("year", "month", "day")))
    )


def _is_valid_reading() -> Column:
    return F.col("station_number").isNotNull() & F.col("reading_date").isNotNull()
