"""Tests for file loads. The malformed lines are synthetic test data."""

import pyarrow.parquet as pq
import pytest

from tallyhouse.sources.json_lines import check_json_lines, read_json_lines
from tallyhouse.sources.memory import from_rows
from tallyhouse.tables.catalog import open_table
from tallyhouse.tables.layout import BY_LOAD, IngestionHours, Layout
from tallyhouse.tables.loads import LoadTarget, load_whole_files
from tallyhouse.tables.writes import append_rows
from tests.helpers import at, get_input_files, collect_tuples, values


def test_malformed_lines_are_quarantined_once_until_file_is_fixed(
    spark, workspace, tmp_path
):
    target = LoadTarget.create(spark, workspace.table("numbers"), "n bigint")

    def write_and_load(content):
        (tmp_path / "drop.json").write_text(content)
        target.load(read_json_lines(spark, str(tmp_path), "n bigint"), "json", "monday")

    for _ in range(2):
        write_and_load('{"n":"1"}\n\n{"n": cut\n{"n":"1"}\n')
    assert values(target.table.rows(), "n") == [1, 1]
    ((source, file_name, line, _),) = collect_tuples(target.quarantine.rows())
    assert (source, file_name.rpartition("/")[2], line) == (
        "json",
        "drop.json",
        '{"n": cut',
    )

    write_and_load('{"n":"1"}\n{"n":2}\n{"n":"1"}\n')
    assert (values(target.table.rows(), "n"), target.quarantine.rows().count()) == (
        [1, 1, 2],
        0,
    )


@pytest.mark.parametrize(
    "layout", [Layout(), Layout(IngestionHours(), cluster_by=["n"])]
)
def test_load_preserves_existing_rows_and_layout(spark, table_of, layout):
    table = table_of([], layout=layout)
    now = at("2025-03-01 09:40Z")
    append_rows(table, spark.range(5, 6).toDF("n"), ingested_at=now)
    lines_df = from_rows(spark, [('{"n":9}',), ("{",), ('{"n":1}',)], "line string")
    validated_df = check_json_lines(
        lines_df.selectExpr("'drop' AS file_name", "line"), "n bigint"
    )
    for _ in range(2):
        target = LoadTarget.create(spark, table.name, "n bigint")
        target.load(validated_df, "json", "monday", now)
    assert values(spark.table(table.name), "n") == [1, 5, 9]
    assert values(target.quarantine.rows(), "line") == ["{"]
    assert open_table(spark, table.name).layout == layout
    if layout.cluster_by:
        file_values = (
            pq.ParquetFile(path).read()["n"].to_pylist()
            for path in get_input_files(table.scan())
        )
        assert (sorted(file_values), len(table.partitions())) == ([[1, 9], [5]], 1)


def load_files(table, files):
    lines = [(name, line) for name, content in files.items() for line in content]
    lines = from_rows(table.spark, lines, "file_name string, line string")
    return collect_tuples(
        load_whole_files(table, check_json_lines(lines, "n int")).orderBy("file_name")
    )


def test_file_load_is_atomic_and_idempotent(table_of):
    table = table_of([], "file_name string, n int", BY_LOAD)
    files = {"a": ['{"n":1}', '{"n":1}'], "b": ['{"n":2}', "{", "{"], "c": [""]}
    expected_report = [
        ("a", "loaded", 0, 2),
        ("b", "failed", 2, 0),
        ("c", "loaded", 0, 0),
    ]
    assert load_files(table, files) == expected_report
    assert load_files(table, files) == expected_report
    assert load_files(table, files | {"b": ['{"n":2}']})[1] == ("b", "loaded", 0, 1)
    assert values(table.rows(), "n") == [1, 1, 2]


def test_ignores_uncommitted_files_from_interrupted_load(spark, table_of):
    table = table_of([], "file_name string, n int", BY_LOAD)
    from_rows(spark, [("a", 1)], table.schema).write.parquet(
        f"{table.location()}/load_id=stopped"
    )
    assert load_files(table, {"a": ['{"n":1}', '{"n":2}']}) == [("a", "loaded", 0, 2)]
