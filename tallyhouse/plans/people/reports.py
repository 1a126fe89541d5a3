"""Time zone-aware reads and derived date and time columns for people data."""

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import times
from tallyhouse.functions.aggregates import exact_mean
from tallyhouse.functions.times import DEFAULT_ZONE, EPOCH, HOUR
from tallyhouse.tables.catalog import Table
from tallyhouse.tables.filters import Bounds, WallClockBounds
from tallyhouse.tables.layout import PARTITION_TIME
from tallyhouse.tables.reads import read_by_ingestion_time


def read_current_hour(
    table: Table, as_of: datetime, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Read the people ingested in the hour containing ``as_of``.

    The partition filter uses the start of that hour as its lower bound. The zone time filter uses
    the start and end of that hour, converted to ``zone``.
    """
    start = EPOCH + times.since_epoch(as_of) // HOUR * HOUR
    lower, upper = (bound.astimezone(ZoneInfo(zone)) for bound in (start, start + HOUR))
    return read_by_ingestion_time(
        table, Bounds(lower=start), Bounds(lower=lower, upper=upper)
    )


def read_local_hours(
    table: Table, lower: datetime, upper: datetime, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Read people whose ingestion hour is within wall-clock bounds, adding it as ``local_hour``."""
    people = read_by_ingestion_time(
        table, WallClockBounds(lower=lower, upper=upper, zone=zone)
    )
    return people.withColumn("local_hour", times.to_local(PARTITION_TIME, zone))


def report_local_days(table: Table, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return the row count, distinct UTC hours and mean age per local date of an hourly table."""
    time_column = table.layout.partitioning.column
    return (
        table.scan()
        .groupBy(times.to_local(time_column, zone).cast("date").alias("local_date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(times.epoch_hour(time_column)).alias("n_hours"),
            exact_mean(F.col("age")).alias("mean_age"),
        )
    )


def compute_hour_bounds(
    df: DataFrame, time_column: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return each distinct timestamp and its UTC hour bounds, both in UTC and in ``zone``."""
    lower = times.floor_to_hour(time_column)
    upper = times.add_hours(lower, 1)
    return (
        df.select(time_column)
        .distinct()
        .select(
            time_column,
            lower.alias("lower_bound"),
            upper.alias("upper_bound"),
            times.to_local(time_column, zone).alias("local_time"),
            times.format_in_zone(lower, zone).alias("lower_text"),
            times.format_in_zone(upper, zone).alias("upper_text"),
        )
    )


def estimate_birth_dates(people: DataFrame) -> DataFrame:
    """Estimate birth dates from ``age`` and the year of ``received_at``.

    Each row gets two estimates in the birth year: 1 April as a date and 1 January as a string.
    """
    as_of_year = F.year(times.utc_wall_clock("received_at"))
    april, january = (
        times.estimate_birth_date(as_of_year, F.col("age"), m, 1) for m in (4, 1)
    )
    return people.select(
        "name",
        "age",
        as_of_year.alias("as_of_year"),
        april.alias("april_dob"),
        january.cast("string").alias("january_dob_text"),
    )
