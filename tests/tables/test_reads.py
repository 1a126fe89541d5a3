from datetime import date, timedelta

import pytest

from tallyhouse.tables.errors import PartitionFilterRequiredError
from tallyhouse.tables.filters import Bounds, Missing, WallClockBounds
from tallyhouse.tables.layout import Days, Hours, IntegerRanges, Layout
from tallyhouse.tables.reads import preview_table, read_by_ingestion_time, read_table
from tests.helpers import at, collect_tuples, count_scanned_partitions, values

MIDNIGHT, ONE, TWO = (at(f"2024-10-27 0{hour}:00Z") for hour in range(3))


def test_ingestion_time_filters_prune_partitions(hourly):
    cases = [
        (Bounds(exact=ONE), [2]),
        (Bounds(lower=ONE), [2, 3, 4]),
        (Bounds(upper=ONE), [0, 1, 2]),
        (Bounds(lower=MIDNIGHT, upper=ONE), [1, 2]),
        (Bounds(exact=TWO, lower=MIDNIGHT, upper=ONE), [3]),
        (Bounds(lower=at("2024-10-27 02:01+01:00")), [3, 4]),
        (Bounds(lower=TWO, upper=ONE), []),
        (WallClockBounds(exact=at("2024-10-27 02:00")), [1, 2]),
        (WallClockBounds(lower=at("2024-10-27 02:30")), [3, 4]),
        (WallClockBounds(upper=at("2024-10-27 05:30"), zone="Asia/Kolkata"), [0, 1]),
    ]
    for bounds, expected in cases:
        df = read_by_ingestion_time(hourly, bounds)
        assert (values(df, "n"), count_scanned_partitions(df)) == (
            expected,
            len(expected),
        ), bounds


def test_zone_filter_applies_time_offset(hourly):
    all_hours = Bounds(upper=at("2030-01-01 00:00Z"))
    assert values(
        read_by_ingestion_time(hourly, all_hours, Bounds(exact=ONE)), "n"
    ) == [1]
    assert values(
        read_by_ingestion_time(hourly, all_hours, Bounds(exact=ONE), timedelta(0)), "n"
    ) == [2]
    assert values(
        read_by_ingestion_time(hourly, Bounds(lower=ONE), Bounds(upper=TWO)), "n"
    ) == [2]


def test_partitions_are_independent_of_session_time_zone(hourly, configure):
    configure({"spark.sql.session.timeZone": "Europe/Paris"})
    assert collect_tuples(
        read_by_ingestion_time(hourly, Bounds(exact=ONE)).select("pt", "n")
    ) == [(ONE, 2)]


def test_rejects_reads_without_required_partition_filter(hourly):
    for filters in (None, {"pt": Bounds()}, {"n": Bounds(lower=1)}):
        with pytest.raises(PartitionFilterRequiredError):
            read_table(hourly, filters)
    with pytest.raises(PartitionFilterRequiredError):
        read_by_ingestion_time(hourly, zone_filter=Bounds(lower=ONE))


def test_rejects_naive_datetime_bound(hourly):
    with pytest.raises(ValueError, match="no time zone"):
        read_by_ingestion_time(hourly, Bounds(lower=at("2024-10-27 02:00")))


def test_integer_range_filters_prune_partitions(table_of):
    ages = [None, -1, 0, 9, 10, 35, 99, 100]
    table = table_of([(age,) for age in ages], layout=Layout(IntegerRanges("n")))
    cases = [
        (Bounds(exact=0), [0], 1),
        (Bounds(lower=9, upper=10), [9, 10], 2),
        (Bounds(lower=0, upper=99), [0, 9, 10, 35, 99], 4),
        (Bounds(lower=95), [99, 100], 2),
        (Bounds(lower=100, upper=200), [100], 1),
        (Bounds(upper=-1), [-1], 1),
        (Missing(), [None], 1),
    ]
    for predicate, expected, num_partitions in cases:
        df = read_table(table, {"n": predicate})
        assert (values(df, "n"), count_scanned_partitions(df)) == (
            expected,
            num_partitions,
        ), predicate


def test_timestamp_column_filters_prune_partitions(table_of):
    times = [None, *(MIDNIGHT + timedelta(minutes=40 * i) for i in range(6))]
    table = table_of(
        [(time,) for time in times], "time timestamp", Layout(Hours("time"))
    )
    cases = [
        (Bounds(lower=times[2], upper=times[3]), times[2:4], 2),
        (Missing(), [None], 1),
        (WallClockBounds(upper=at("2024-10-27 02:30")), [times[1], times[3]], 2),
    ]
    for predicate, expected, num_partitions in cases:
        df = read_table(table, {"time": predicate})
        assert (values(df, "time"), count_scanned_partitions(df)) == (
            expected,
            num_partitions,
        ), predicate


def test_multi_day_partitions_are_pruned_across_epoch_boundary(table_of):
    days = [date(1969, 12, 20) + timedelta(days=i) for i in range(25)]
    table = table_of([(day,) for day in days], "day date", Layout(Days("day", width=7)))
    df = read_table(
        table, {"day": Bounds(lower=date(1969, 12, 30), upper=date(1970, 1, 2))}
    )
    assert (values(df, "day"), count_scanned_partitions(df)) == (days[10:14], 2)


@pytest.mark.parametrize("limit, shown", [(0, 0), (3, 3), (10, 5)])
def test_preview_includes_row_numbers_and_total_count(spark, hourly, limit, shown):
    preview = collect_tuples(preview_table(spark, hourly.name, limit))
    assert [(row_no, total) for row_no, _, total in preview] == [
        (n + 1, 5) for n in range(shown)
    ]
    assert len({n for _, n, _ in preview}) == shown
