import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.tables import retention
from tallyhouse.tables.catalog import Table
from tallyhouse.tables.errors import TableError
from tallyhouse.tables.filters import Bounds
from tallyhouse.tables.retention import archive_partitions
from tallyhouse.tables.rewrites import compact
from tallyhouse.tables.versions import Version
from tallyhouse.tables.writes import append_rows
from tests.helpers import Stopped, at, get_input_files, stop_at, values

RETENTION_CUTOFF = at("2024-10-27 01:00Z")


def test_archives_expired_partitions_without_rewriting_retained_files(
    workspace, hourly
):
    original_files = get_input_files(hourly.scan())
    for _ in range(2):
        archive = archive_partitions(
            hourly, workspace.table("archive"), RETENTION_CUTOFF
        )
    assert (values(archive.rows(), "n"), values(hourly.rows(), "n")) == (
        [0, 1],
        [2, 3, 4],
    )
    assert archive.layout == hourly.layout
    assert get_input_files(hourly.scan()) < original_files


@pytest.mark.parametrize(
    "owner, step, when",
    [
        (DataFrameWriter, "parquet", {"call": 2, "after": True}),
        (Version, "join_table", {}),
        (retention, "append_arranged_once", {"after": True}),
        (Table, "drop_partitions", {"after": True}),
    ],
)
def test_late_rows_arriving_before_retry_are_archived_exactly_once(
    spark, workspace, hourly, owner, step, when
):
    with stop_at(owner, step, **when), pytest.raises(Stopped):
        archive_partitions(hourly, workspace.table("archive"), RETENTION_CUTOFF)
    append_rows(
        hourly, spark.range(9, 10).toDF("n"), ingested_at=at("2024-10-27 00:10Z")
    )
    archive = archive_partitions(hourly, workspace.table("archive"), RETENTION_CUTOFF)
    assert (values(archive.rows(), "n"), values(hourly.rows(), "n")) == (
        [0, 1, 9],
        [2, 3, 4],
    )


def test_late_row_does_not_restore_data_replaced_by_compaction(
    spark, workspace, hourly
):
    compact(hourly, {"pt": Bounds(upper=RETENTION_CUTOFF)})
    for late_value in (8, 9):
        archive = archive_partitions(
            hourly, workspace.table("archive"), RETENTION_CUTOFF
        )
        late_df = spark.range(late_value, late_value + 1).toDF("n")
        append_rows(hourly, late_df, ingested_at=at("2024-10-27 00:10Z"))
    assert (values(archive.rows(), "n"), values(hourly.rows(), "n")) == (
        [0, 1, 8],
        [2, 3, 4, 9],
    )


def test_archiving_requires_hourly_partitions_and_distinct_destination(
    workspace, hourly, table_of
):
    with pytest.raises(TableError):
        archive_partitions(
            table_of([(1,)]), workspace.table("archive"), RETENTION_CUTOFF
        )
    with pytest.raises(TableError):
        archive_partitions(hourly, hourly.name.upper(), RETENTION_CUTOFF)
