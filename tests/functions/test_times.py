from datetime import date, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import times
from tests.helpers import at, evaluate

DST_TRANSITION_TIMESTAMPS = [
    at(start) + timedelta(minutes=50 * step, microseconds=step)
    for start in (
        "2024-03-30 22:00Z",
        "2024-10-26 22:00Z",
        "2024-11-03 02:00Z",
        "1969-12-31 20:00Z",
    )
    for step in range(8)
]


@pytest.fixture(params=["UTC", "Asia/Kolkata", "Europe/Paris"], autouse=True)
def session_zone(request, configure):
    configure({"spark.sql.session.timeZone": request.param})


def evaluate_on_dst_timestamps(spark, func):
    return evaluate(spark, func, DST_TRANSITION_TIMESTAMPS, "timestamp")


def test_floor_to_hour_uses_utc(spark):
    expected = [ts.replace(minute=0, microsecond=0) for ts in DST_TRANSITION_TIMESTAMPS]
    assert evaluate_on_dst_timestamps(spark, times.floor_to_hour) == expected


def test_add_hours_uses_elapsed_time(spark):
    expected = [ts + timedelta(hours=25) for ts in DST_TRANSITION_TIMESTAMPS]
    assert (
        evaluate_on_dst_timestamps(spark, lambda ts: times.add_hours(ts, 25))
        == expected
    )


@pytest.mark.parametrize("zone", ["Europe/Paris", "America/New_York"])
def test_local_times_match_zoneinfo(spark, zone):
    local_times = [ts.astimezone(ZoneInfo(zone)) for ts in DST_TRANSITION_TIMESTAMPS]
    naive_times = evaluate_on_dst_timestamps(spark, lambda ts: times.to_local(ts, zone))
    assert naive_times == [ts.replace(tzinfo=None) for ts in local_times]
    formatted = evaluate_on_dst_timestamps(
        spark, lambda ts: times.format_in_zone(ts, zone)
    )
    assert formatted == [f"{ts:%F %T %Z%z}" for ts in local_times]


def test_format_pattern_supports_commas_and_quotes(spark):
    formatted = evaluate_on_dst_timestamps(
        spark, lambda ts: times.format_in_zone(ts, "UTC", 'MMM d, "yy"')
    )
    assert formatted[0] == 'Mar 30, "24"'


def test_rejects_mismatched_timezone_awareness():
    with pytest.raises(ValueError, match="no time zone"):
        times.instant(at("2024-01-01 00:00"))
    with pytest.raises(ValueError, match="has a time zone"):
        times.wall_clock(at("2024-01-01 00:00Z"))


def test_invalid_birth_date_returns_null(spark):
    def estimate_leap_day_birth_date(age):
        return times.estimate_birth_date(F.lit(2024), age, 2, 29)

    actual = evaluate(
        spark, estimate_leap_day_birth_date, [4, -4, 1, 2024, -(2**63), None], "bigint"
    )
    assert actual == [date(2020, 2, 29), date(2028, 2, 29), None, None, None, None]
