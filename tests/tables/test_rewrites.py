from datetime import date
from itertools import pairwise, permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.sources.memory import from_rows
from tallyhouse.tables import versions
from tallyhouse.tables.errors import TableError
from tallyhouse.tables.filters import Bounds
from tallyhouse.tables.layout import Days, Layout
from tallyhouse.tables.rewrites import compact, upsert_latest
from tallyhouse.tables.versions import expire_versions
from tallyhouse.tables.writes import append_rows, replace_partitions, overwrite_rows
from tests.helpers import (
    Stopped,
    at,
    collect_multiset,
    get_input_files,
    list_data_files,
    collect_tuples,
    stop_at,
    values,
)

MONDAY, TUESDAY, FRIDAY = (date(2024, 1, day) for day in (1, 2, 5))
INPUT_BATCHES = (
    [(MONDAY, 1, "first"), (TUESDAY, 5, "final")],
    [(MONDAY, 2, None), (TUESDAY, 4, "late"), (FRIDAY, 1, "new"), (FRIDAY, 1, "new")],
)
EXPECTED_MERGED_ROWS = [(MONDAY, 2, None), (TUESDAY, 5, "final"), (FRIDAY, 1, "new")]


@pytest.fixture
def daily(table_of):
    return table_of([], "day date, version int, note string", Layout(Days("day")))


def merge(table, rows):
    upsert_latest(
        table, from_rows(table.spark, rows, table.schema), ["day"], ["version"]
    )


def collect_table_rows(table):
    return collect_tuples(table.rows().orderBy("day"))


@pytest.mark.parametrize("deliveries", list(permutations(INPUT_BATCHES)))
def test_upsert_is_order_independent_and_idempotent(daily, deliveries):
    for batch in (*deliveries, [], deliveries[0]):
        merge(daily, batch)
    assert collect_table_rows(daily) == EXPECTED_MERGED_ROWS


def test_upsert_preserves_files_of_unaffected_partitions(daily):
    merge(daily, INPUT_BATCHES[0])
    files_before = get_input_files(daily.scan())
    merge(daily, [(MONDAY, 9, "corrected")])
    assert len(files_before & get_input_files(daily.scan())) == 1


def test_upsert_rewrites_only_changed_partitions(daily):
    merge(daily, INPUT_BATCHES[0])
    files_before = list_data_files(daily.home())
    merge(daily, [*INPUT_BATCHES[0], (TUESDAY, 4, "late")])
    assert list_data_files(daily.home()) == files_before
    merge(daily, [*INPUT_BATCHES[0], (MONDAY, 9, "corrected")])
    assert len(list_data_files(daily.home()) - files_before) == 1


def test_expiry_deletes_unused_versions_from_current_process_and_lists_others(daily):
    merge(daily, [(MONDAY, 0, "from an earlier process")])
    previous_process_files = list_data_files(daily.home())
    versions._cleanup_callbacks.clear()
    for batch in (*INPUT_BATCHES, [(MONDAY, 8, "replaced")], [(MONDAY, 9, "kept")]):
        merge(daily, batch)
    files_before = list_data_files(daily.home())
    rows_before = collect_table_rows(daily)
    (listed_folder,) = expire_versions(daily)
    assert list_data_files(listed_folder) == previous_process_files
    assert len(files_before - list_data_files(daily.home())) == 1
    assert collect_table_rows(daily) == rows_before


def test_compaction_writes_clustered_files_with_non_overlapping_ranges(
    table_of, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    for start in range(3):
        table = table_of(
            [(n,) for n in range(start, 300, 3)], layout=Layout(cluster_by=["n"])
        )
    compact(table)
    file_values = sorted(
        pq.read_table(path)["n"].to_pylist() for path in get_input_files(table.scan())
    )
    assert len(file_values) == 4
    assert all(previous[-1] < current[0] for previous, current in pairwise(file_values))
    assert sum(file_values, []) == list(range(300))


def test_interrupted_upsert_preserves_rows_and_completes_on_retry(daily):
    merge(daily, INPUT_BATCHES[0])
    with stop_at(DataFrameWriter, "parquet", after=True), pytest.raises(Stopped):
        merge(daily, INPUT_BATCHES[1])
    assert collect_table_rows(daily) == INPUT_BATCHES[0]
    merge(daily, INPUT_BATCHES[1])
    assert collect_table_rows(daily) == EXPECTED_MERGED_ROWS


def test_upsert_key_must_determine_partition(daily):
    with pytest.raises(TableError):
        upsert_latest(daily, daily.rows(), ["note"], ["version"])


def test_upsert_handles_null_date_partition(daily):
    for version in (1, 3, 2):
        merge(daily, [(None, version, "undated")])
    assert collect_table_rows(daily) == [(None, 3, "undated")]


def test_compaction_rewrites_only_selected_partitions(spark, hourly):
    for hour in ("2024-10-27 00:00Z", "2024-10-27 01:00Z"):
        append_rows(hourly, spark.range(9, 10).toDF("n"), ingested_at=at(hour))
    rows_before = collect_multiset(hourly.scan())
    compact(hourly, {"pt": Bounds(upper=at("2024-10-27 00:00Z")), "n": Bounds(exact=9)})
    assert collect_multiset(hourly.scan()) == rows_before
    assert len(get_input_files(hourly.scan())) == 6


def test_compacted_partitions_support_appends_and_overwrites(spark, hourly):
    compact(hourly, {"pt": Bounds(lower=at("2024-10-27 00:00Z"))})
    append_rows(
        hourly, spark.range(8, 9).toDF("n"), ingested_at=at("2024-10-27 00:00Z")
    )
    replace_partitions(
        hourly, spark.range(9, 10).toDF("n"), ingested_at=at("2024-10-27 01:00Z")
    )
    assert values(hourly.rows(), "n") == [0, 1, 3, 4, 8, 9]
    overwrite_rows(
        hourly, spark.range(7, 8).toDF("n"), ingested_at=at("2024-10-27 02:00Z")
    )
    assert values(hourly.rows(), "n") == [7]
    append_rows(
        hourly, spark.range(6, 7).toDF("n"), ingested_at=at("2024-10-27 00:00Z")
    )
    assert values(hourly.rows(), "n") == [6, 7]
