"""Column expressions for timestamps, wall-clock times and dates.

Spark's ``date_trunc``, ``date_format`` and ``year`` depend on the session time zone. These
functions use epoch arithmetic or an explicit time zone, so results are the same in every session.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Europe/Paris"
# Date, time, zone abbreviation and offset, as in "2024-03-31 03:00:00 CEST+0200".
ZONED_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss zZ"

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)
SECONDS_PER_HOUR = 3600
FIRST_YEAR, LAST_YEAR = 1, 9999


def since_epoch(moment: datetime) -> timedelta:
    """Return the time elapsed since the epoch. ``moment`` must be timezone-aware."""
    if moment.utcoffset() is None:
        raise ValueError(f"{moment} has no time zone, so it names no instant")
    return moment - EPOCH


def epoch_micros(moment: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the epoch."""
    return since_epoch(moment) // timedelta(microseconds=1)


def instant(moment: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(epoch_micros(moment)))


def wall_clock(moment: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    if moment.utcoffset() is not None:
        raise ValueError(f"{moment} has a time zone, so it is not a wall-clock time")
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def epoch_hour(time: Column | str) -> Column:
    """Convert a timestamp to hours since the epoch, rounded down."""
    return F.floor(F.unix_seconds(time) / SECONDS_PER_HOUR)


def epoch_hour_to_timestamp(hours_since_epoch: Column) -> Column:
    """Return the start timestamp of an ``epoch_hour``."""
    return F.timestamp_seconds(hours_since_epoch * SECONDS_PER_HOUR)


def floor_to_hour(time: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return epoch_hour_to_timestamp(epoch_hour(time))


def add_hours(time: Column | str, hours: int) -> Column:
    """Add elapsed hours to a timestamp, regardless of daylight saving transitions."""
    return F.timestamp_micros(
        F.unix_micros(time) + hours * SECONDS_PER_HOUR * 1_000_000
    )


def utc_wall_clock(time: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(time), wall_clock(EPOCH.replace(tzinfo=None))
    )


def to_local(time: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in ``zone``, accounting for daylight saving."""
    return utc_wall_clock(F.from_utc_timestamp(time, zone))


def format_in_zone(
    time: Column | str, zone: str = DEFAULT_ZONE, pattern: str = ZONED_TIMESTAMP_FORMAT
) -> Column:
    """Format a timestamp in ``zone``, using the abbreviation and offset in effect at that time."""
    # Use to_csv because it accepts a time zone. These options prevent it from quoting the output.
    no_quote_options = {"sep": "\N{INFORMATION SEPARATOR ONE}", "quote": ""}
    return F.to_csv(
        F.struct(time),
        {"timeZone": zone, "timestampFormat": pattern, **no_quote_options},
    )


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from integer parts, returning null if invalid or outside years 1 to 9999."""
    is_valid_month = year.between(FIRST_YEAR, LAST_YEAR) & month.between(1, 12)
    month_start = F.when(
        is_valid_month,
        F.make_date(year.try_cast("int"), month.try_cast("int"), F.lit(1)),
    )
    is_valid_day = day.between(1, F.dayofmonth(F.last_day(month_start)))
    return F.when(is_valid_day, F.date_add(month_start, day.try_cast("int") - 1))


def estimate_birth_date(
    as_of_year: Column, age: Column, month: int, day: int
) -> Column:
    """Return the given month and day in year ``as_of_year - age``, or null for an invalid date."""
    return calendar_date(
        F.try_subtract(as_of_year.cast("long"), age), F.lit(month), F.lit(day)
    )
