import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.tables import copies
from tallyhouse.tables.catalog import Table, find_table, open_table
from tallyhouse.tables.copies import copy_tables, move_tables
from tallyhouse.tables.errors import (
    DestinationError,
    SchemaMismatchError,
    TableError,
    TableNotFoundError,
)
from tallyhouse.tables.layout import IngestionHours, Layout
from tallyhouse.tables.versions import Version
from tallyhouse.tables.writes import append_rows, replace_partitions
from tests.helpers import (
    Stopped,
    at,
    collect_multiset,
    get_input_files,
    stop_at,
    values,
)


@pytest.fixture
def sources(table_of):
    return [table_of([(1,), (2,)], name="one").name, table_of([(2,)], name="two").name]


@pytest.fixture
def target(workspace):
    return workspace.table("target")


def test_copy_preserves_duplicates_and_sources(spark, sources, target):
    report = copy_tables(spark, sources, target)
    assert report.succeeded and report.copied
    assert values(spark.table(target), "n") == [1, 2, 2]
    assert [values(spark.table(name), "n") for name in sources] == [[1, 2], [2]]


def test_non_empty_destination_requires_write_mode(spark, sources):
    source, destination = sources
    with pytest.raises(DestinationError):
        copy_tables(spark, source, destination)
    with pytest.raises(DestinationError):
        move_tables(spark, source, destination)
    copy_tables(spark, source, destination, mode="append")
    assert values(spark.table(destination), "n") == [1, 2, 2]
    copy_tables(spark, source, destination, mode="overwrite")
    assert values(spark.table(destination), "n") == [1, 2]


@pytest.mark.parametrize("operation", [copy_tables, move_tables])
def test_missing_source_leaves_tables_unchanged(
    spark, workspace, sources, target, operation
):
    source_names = [sources[0], workspace.table("absent")]
    report = operation(spark, source_names, target)
    assert report.succeeded and not report.copied
    with pytest.raises(TableNotFoundError):
        operation(spark, source_names, target, missing_ok=False).raise_on_failure()
    assert find_table(spark, sources[0]) and not find_table(spark, target)


def test_rejects_destination_matching_source_after_name_normalization(spark, sources):
    with pytest.raises(DestinationError):
        copy_tables(
            spark, sources, f"spark_catalog.{sources[1].upper()}", mode="overwrite"
        )
    assert values(spark.table(sources[1]), "n") == [2]


def test_rejects_mismatched_schemas(spark, sources, table_of, target):
    mismatched_table = table_of([], "n int", name="other").name
    with pytest.raises(SchemaMismatchError):
        copy_tables(spark, [*sources, mismatched_table], target)
    with pytest.raises(SchemaMismatchError):
        copy_tables(spark, sources, mismatched_table)


def test_move_preserves_rows_partitions_and_layout(spark, hourly, target):
    original_rows = collect_multiset(hourly.scan())
    assert move_tables(spark, hourly.name, target).copied
    assert move_tables(spark, hourly.name, target).succeeded
    moved = open_table(spark, target)
    assert (collect_multiset(moved.scan()), moved.layout) == (
        original_rows,
        hourly.layout,
    )
    assert not find_table(spark, hourly.name)
    replace_partitions(
        moved, spark.range(9, 10).toDF("n"), ingested_at=at("2024-10-27 00:00Z")
    )
    assert values(moved.rows(), "n") == [0, 2, 3, 4, 9]


def test_copy_compacts_small_loads_into_one_file_per_hour(spark, table_of):
    landing = table_of(
        [], layout=Layout(IngestionHours(), by_load=True), name="landing"
    )
    for i in range(3):
        append_rows(
            landing, spark.range(i + 1).toDF("n"), ingested_at=at("2024-01-01 09:30Z")
        )
    compacted = table_of([], layout=Layout(IngestionHours()), name="settled")
    copy_tables(spark, landing.name, compacted.name).raise_on_failure()
    assert collect_multiset(compacted.scan().select("n", "pt")) == collect_multiset(
        landing.scan().select("n", "pt")
    )
    assert len(get_input_files(compacted.scan())) == 1


def test_rejects_destination_without_ingestion_times(spark, hourly, table_of):
    with pytest.raises(SchemaMismatchError, match="ingestion times"):
        move_tables(spark, hourly.name, table_of([]).name)


def test_copy_preserves_partitions_of_table_created_by_other_tools(
    spark, workspace, target
):
    spark.range(2).selectExpr("id", "id AS part").write.partitionBy("part").saveAsTable(
        workspace.table("foreign")
    )
    copy_tables(spark, workspace.table("foreign"), target).raise_on_failure()
    assert {path.parent.name for path in get_input_files(spark.table(target))} == {
        "part=0",
        "part=1",
    }


def test_failed_copy_is_reported_and_preserves_source(spark, sources, target):
    # Corrupt a source file to make the copy fail.
    data_file = max(
        get_input_files(spark.table(sources[0])), key=lambda path: path.stat().st_size
    )
    original_bytes = data_file.read_bytes()
    data_file.write_bytes(b"x" * len(original_bytes))
    assert not copy_tables(spark, sources, target).succeeded
    assert not move_tables(spark, sources, target).succeeded
    data_file.write_bytes(original_bytes)
    assert move_tables(spark, sources, target).succeeded
    assert values(spark.table(target), "n") == [1, 2, 2]


@pytest.mark.parametrize(
    "owner, step, when",
    [
        (copies, "append_arranged_once", {}),
        (DataFrameWriter, "parquet", {"after": True}),
        (Version, "join_table", {}),
        (Version, "join_table", {"after": True}),
        (copies, "append_arranged_once", {"after": True}),
        (Table, "drop", {}),
        (Table, "drop", {"call": 2}),
        (Table, "drop", {"call": 2, "after": True}),
    ],
)
def test_interrupted_move_completes_on_retry(spark, sources, target, owner, step, when):
    with stop_at(owner, step, **when), pytest.raises(Stopped):
        move_tables(spark, sources, target)
    assert move_tables(spark, sources, target).succeeded
    assert values(spark.table(target), "n") == [1, 2, 2]
    assert not any(find_table(spark, name) for name in sources)


def test_resumed_move_rejects_destination_with_new_rows(spark, sources, target):
    with stop_at(DataFrameWriter, "parquet"), pytest.raises(Stopped):
        move_tables(spark, sources, target)
    append_rows(open_table(spark, target), spark.range(7, 9).toDF("n"))
    with pytest.raises(DestinationError):
        move_tables(spark, sources, target)
    assert values(spark.table(target), "n") == [7, 8]
    assert values(spark.table(sources[0]), "n") == [1, 2]


def test_resumed_move_preserves_rows_appended_after_copy_completed(
    spark, sources, target
):
    with stop_at(Version, "join_table"), pytest.raises(Stopped):
        move_tables(spark, sources, target)
    append_rows(open_table(spark, target), spark.range(7, 9).toDF("n"))
    move_tables(spark, sources, target).raise_on_failure()
    assert values(spark.table(target), "n") == [1, 2, 2, 7, 8]


def test_failed_overwrite_preserves_destination(spark, sources):
    source, destination = sources
    # Corrupt a source file to make the overwrite fail.
    data_file = max(
        get_input_files(spark.table(source)), key=lambda path: path.stat().st_size
    )
    original_bytes = data_file.read_bytes()
    data_file.write_bytes(b"x" * len(original_bytes))
    assert not copy_tables(spark, source, destination, mode="overwrite").succeeded
    assert not move_tables(spark, source, destination, overwrite=True).succeeded
    assert values(spark.table(destination), "n") == [2]
    data_file.write_bytes(original_bytes)
    move_tables(spark, source, destination, overwrite=True).raise_on_failure()
    assert values(spark.table(destination), "n") == [1, 2]


def test_source_with_rows_appended_after_copy_is_not_dropped(spark, sources, target):
    with stop_at(Table, "drop", call=2), pytest.raises(Stopped):
        move_tables(spark, sources, target)
    append_rows(open_table(spark, sources[1]), spark.range(1).toDF("n"))
    assert not move_tables(spark, sources, target).succeeded
    assert values(spark.table(sources[1]), "n") == [0, 2]


@pytest.mark.parametrize("stopped", [False, True])
def test_recreated_source_does_not_overwrite_moved_rows(
    spark, table_of, target, stopped
):
    source = table_of([(1,)]).name
    if stopped:
        with stop_at(Table, "drop", after=True), pytest.raises(Stopped):
            move_tables(spark, source, target)
    else:
        move_tables(spark, source, target)
    table_of([(2,)])
    for _ in range(2):
        with pytest.raises(TableError):
            move_tables(spark, source, target).raise_on_failure()
    assert values(spark.table(source), "n") == [2]
    assert values(spark.table(target), "n") == [1]
