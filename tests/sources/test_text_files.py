import gzip

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyhouse.operators.routing import route
from tallyhouse.sources.memory import from_rows
from tallyhouse.sources.text_files import (
    read_lines,
    read_outputs,
    write_lines,
    write_outputs,
)
from tests.helpers import collect_tuples, values


def create_lines_df(spark, *lines):
    return from_rows(spark, [(line,) for line in lines], "line string")


def test_read_lines_splits_on_crlf_cr_lf_and_file_boundaries(spark, tmp_path):
    (tmp_path / "mixed.txt").write_bytes("a\r\nb\rc\n\nd\u2028e".encode())
    (tmp_path / "empty.txt").touch()
    (tmp_path / "deeper").mkdir()
    (tmp_path / "deeper" / "packed.txt.gz").write_bytes(gzip.compress(b"f\n"))
    assert values(read_lines(spark, str(tmp_path)), "line") == [
        "",
        "a",
        "b",
        "c",
        "d\u2028e",
        "f",
    ]


def test_read_lines_supports_custom_delimiter(spark, tmp_path):
    (tmp_path / "records.txt").write_text("a\nb;;c")
    lines = read_lines(spark, str(tmp_path), delimiter=";", with_file_name=True)
    assert values(lines, "line") == ["", "a\nb", "c"]
    assert lines.first()["file_name"].endswith("records.txt")


def test_write_lines_overwrites_previous_output(spark, tmp_path):
    write_lines(create_lines_df(spark, "old", "older"), str(tmp_path))
    write_lines(create_lines_df(spark, "new"), str(tmp_path))
    assert values(read_lines(spark, str(tmp_path)), "line") == ["new"]


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_lines_refuses_to_overwrite_unrelated_files(spark, tmp_path, target):
    write_lines(create_lines_df(spark, "old"), str(tmp_path))
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_lines(create_lines_df(spark, "new"), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_write_lines_refuses_to_overwrite_parquet_directory(spark, workspace):
    spark.range(1).write.parquet(workspace.path("table"))
    with pytest.raises(FileExistsError):
        write_lines(create_lines_df(spark, "new"), workspace.path("table"))


def test_round_trip_preserves_byte_order_marks(spark, tmp_path):
    write_lines(create_lines_df(spark, "\ufeffa", "\ufeffb").coalesce(1), str(tmp_path))
    assert values(read_lines(spark, str(tmp_path)), "line") == ["\ufeffa", "\ufeffb"]


def test_write_outputs_creates_partition_per_tag_and_removes_stale_ones(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    lines = create_lines_df(spark, "a")
    write_outputs(route(lines, {"earlier": F.lit(True)}), str(tmp_path))
    write_outputs(
        route(lines, {"all": F.lit(True), "none": F.lit(False)}), str(tmp_path)
    )
    assert {path.name for path in tmp_path.glob("tag=*")} == {"tag=all", "tag=none"}
    assert collect_tuples(read_outputs(spark, str(tmp_path))) == [("all", "a")]


@pytest.mark.parametrize(
    "row", [(1,), (1, "a", "b"), ("one", "a"), (2**40, "a"), (1.5, "a")]
)
def test_from_rows_rejects_schema_mismatch(spark, row):
    with pytest.raises((ValueError, TypeError, pa.ArrowException)):
        from_rows(spark, [row], "n int, text string")


def test_tagged_rows_are_written_without_a_sort(
    spark, workspace, tmp_path, monkeypatch
):
    table, plans = workspace.table("tagged"), []
    spark.sql(
        f"CREATE TABLE {table} (line string, tag string) USING text PARTITIONED BY (tag)"
    )

    def capture_write_plan(writer, folder):
        statement = f"EXPLAIN INSERT INTO {table} BY NAME TABLE {{rows}}"
        plans.append(spark.sql(statement, rows=writer._df).first()[0])

    monkeypatch.setattr(DataFrameWriter, "text", capture_write_plan)
    outputs = route(
        create_lines_df(spark, "a", "b"), {name: F.col("line") == name for name in "ab"}
    )
    write_outputs(outputs, str(tmp_path))
    outputs.rows.write.text(str(tmp_path))
    assert [("InsertInto" in plan, "Sort [tag" in plan) for plan in plans] == [
        (True, False),
        (True, True),
    ]
