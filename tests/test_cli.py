from tallyhouse.cli import main
from tallyhouse.plans.marks.sql import OVERALL_MEAN
from tallyhouse.plans.registry import get_named_queries
from tallyhouse.workspace import generate_unique_name
from tests.comparison import assert_matches_sql


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(get_named_queries())


def test_query_writes_result_to_output_path(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "mean")
    assert (
        main(["query", "mean_mark_global", "--data", awkward_dir, "--output", output])
        == 0
    )
    assert_matches_sql(spark.read.parquet(output), awkward_dir, OVERALL_MEAN)


def test_dataflow_job_rejects_overwriting_input(awkward_dir, tmp_path, capsys):
    (tmp_path / "corpus.txt").write_text("ebb")
    (tmp_path / "_SUCCESS").touch()
    path_args = ["--text", str(tmp_path), "--output", str(tmp_path)]
    assert main(["dataflow", "--data", awkward_dir, *path_args]) == 1
    assert "would destroy the input" in capsys.readouterr().err


def test_warehouse_job_drops_database_by_default(spark, empty_dir, capsys):
    database = generate_unique_name("cli")
    assert main(["warehouse", "--data", empty_dir, "--database", database]) == 0
    assert "weather_union" in capsys.readouterr().out
    assert not spark.catalog.databaseExists(database)


def test_exit_code_reflects_copy_result(spark, workspace):
    source, move_target, copy_target = map(workspace.table, ("one", "two", "three"))
    spark.range(3).write.saveAsTable(source)
    assert main(["move", source, move_target]) == 0
    assert main(["copy", source, copy_target]) == 0
    assert main(["copy", source, copy_target, "--strict"]) == 1
    assert spark.table(move_target).count() == 3


def test_load_reports_loaded_and_quarantined_row_counts(
    spark, workspace, tmp_path, capsys
):
    # The last line is deliberately malformed.
    (tmp_path / "drop.csv").write_text(
        "source,file_name,line\nmail,a.txt,1\nmail,a.txt,one\n"
    )
    table = workspace.table("quotes")
    schema = "source string, file_name string, line int"
    assert (
        main(
            [
                "load",
                "csv",
                str(tmp_path),
                table,
                "--schema",
                schema,
                "--load-id",
                "007",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out == f"{table}: 1 rows\n{table}_quarantine: 1 rows\n"
    assert spark.table(table).collect() == [("mail", "a.txt", 1, "007")]
