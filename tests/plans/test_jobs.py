"""Tests for job outputs, cleanup and rerun behaviour."""

import json
from collections import Counter
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.datasets import SCHEMAS, load
from tallyhouse.plans.full_runs import dataflow, sql, warehouse
from tallyhouse.plans.full_runs.dataflow import UNMATCHED_MARKS_OUTPUT, run_dataflow
from tallyhouse.plans.full_runs.queries import dataflow_full_run
from tallyhouse.plans.full_runs.warehouse import WarehouseInputs, run_warehouse
from tallyhouse.plans.marks.reports import (
    collect_marks_by_student,
    format_marks_by_student,
)
from tallyhouse.plans.people.queries import people_recluster
from tallyhouse.plans.people.storage import ingest_people, create_people_table
from tallyhouse.plans.questions.queries import TARGET_TAG
from tallyhouse.plans.text import running_counts
from tallyhouse.plans.text.running_counts import WordCountStore
from tallyhouse.plans.weather import sql as weather_sql
from tallyhouse.plans.weather.current import (
    SENT_COLUMNS,
    CurrentReadings,
    summarise_months,
)
from tallyhouse.plans.weather.history import WeatherHistory
from tallyhouse.plans.weather.loading import append_readings, consolidate_sources
from tallyhouse.plans.weather.queries import weather_bad_line_report
from tallyhouse.sources.memory import from_rows
from tallyhouse.tables import changelog
from tallyhouse.tables.catalog import open_table
from tallyhouse.tables.changelog import Changelog
from tallyhouse.tables.errors import TableError, TableNotFoundError
from tallyhouse.workspace import get_shared_folder, generate_unique_name
from tests.awkward_data import BIRTH_DATES, HEADER, LINES
from tests.comparison import assert_matches_sql, run_sql
from tests.helpers import (
    Stopped,
    at,
    collect_multiset,
    get_input_files,
    get_executed_plan,
    list_data_files,
    collect_tuples,
    local_path,
    stop_at,
    values,
)


def test_dataflow_job_overwrites_output_of_interrupted_run(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "corpus.txt").write_text("\n" + "\n".join(LINES), encoding="utf-8")
    output = tmp_path / "output"
    for stale_dir in ("_temporary/0", "tag=word_count", "tag=retired"):
        (output / stale_dir).mkdir(parents=True)
        (output / stale_dir / "part-0.txt").write_text("stale\n")
    names = ("contact_emails", "contact_phones", "student_marks")
    inputs = [load(spark, awkward_dir, name) for name in names]
    line_counts = run_dataflow(str(tmp_path / "corpus.txt"), *inputs, str(output))
    assert_matches_sql(line_counts, awkward_dir, sql.OUTPUT_LINE_COUNTS)
    folders = sorted(
        path.name.removeprefix("tag=") for path in output.iterdir() if path.is_dir()
    )
    assert folders == sorted(
        [*values(line_counts, "output_name"), UNMATCHED_MARKS_OUTPUT]
    )
    unmatched = "".join(
        path.read_text("utf-8")
        for path in output.glob(f"tag={UNMATCHED_MARKS_OUTPUT}/part-*")
    )
    assert '{"student":"Bo","subject":"maths","mark":-5}' in unmatched.split("\n")
    word_counts = "".join(
        path.read_text("utf-8") for path in output.glob("tag=word_count/part-*")
    )
    assert "one\t6" in word_counts.split("\n")


def test_dataflow_job_scans_full_mark_rows_once(spark, awkward_dir):
    with patch.object(
        dataflow, "write_outputs", wraps=dataflow.write_outputs
    ) as write_spy:
        dataflow_full_run(spark, awkward_dir)
    plan = get_executed_plan(write_spy.call_args.args[0].rows)
    assert (
        sum("FileScan" in node and "subject#" in node for node in plan.splitlines())
        == 1
    )


def test_dataflow_job_routes_edge_case_and_duplicate_marks(spark, empty_dir, tmp_path):
    maths = [("Ada", "Maths", 64), ("Ada", "Maths", 64), (None, "Maths", None)]
    sciences = [("Bo\nLee", "Physics", -5), ("", "Chemistry", 0)]
    unmatched = [
        ("Ada", "maths", 1),
        ("Bo", "", 2),
        (None, None, None),
        (None, None, None),
    ]
    marks = [*maths, *sciences, ("Ada", "Biology", 7), *unmatched]
    (tmp_path / "corpus.txt").touch()
    contacts = [
        load(spark, empty_dir, name) for name in ("contact_emails", "contact_phones")
    ]
    marks_df = from_rows(spark, marks, SCHEMAS["student_marks"])
    run_dataflow(
        str(tmp_path / "corpus.txt"), *contacts, marks_df, str(tmp_path / "output")
    )

    def read_output_rows(name):
        files = (tmp_path / "output").glob(f"tag={name}/part-*")
        lines = (
            line for path in files for line in path.read_text("utf-8").splitlines()
        )
        return Counter(tuple(json.loads(line).values()) for line in lines)

    assert read_output_rows("maths_students") == Counter(maths)
    assert read_output_rows("merged_marks") == Counter([*marks, *maths, *sciences])
    assert read_output_rows(UNMATCHED_MARKS_OUTPUT) == Counter(unmatched)


@pytest.fixture
def inputs(spark, awkward_dir):
    return WarehouseInputs.read(spark, awkward_dir)


def test_interrupted_warehouse_job_completes_on_rerun(spark, inputs, awkward_dir):
    database = generate_unique_name("kept")
    with stop_at(warehouse, "copy_tables", call=3), pytest.raises(Stopped):
        run_warehouse(inputs, database, TARGET_TAG, clean_up=False)
    for name, layout in warehouse.PEOPLE_LAYOUTS.items():
        assert open_table(spark, f"{database}.{name}").layout == layout
    assert not spark.table(f"{database}.weather_quarantine").isEmpty()
    database_dir = local_path(spark.catalog.getDatabase(database).locationUri)
    assert database_dir.parent == local_path(spark.conf.get("spark.sql.warehouse.dir"))
    assert_matches_sql(
        run_warehouse(inputs, database, TARGET_TAG), awkward_dir, sql.TABLE_ROW_COUNTS
    )
    assert not spark.catalog.databaseExists(database)


def test_warehouse_job_cleans_up_on_failure(spark, inputs):
    database = generate_unique_name("failed")
    shared_dir = local_path(get_shared_folder(spark))

    def list_temp_dirs():
        return {
            *shared_dir.glob("tallyhouse_warehouse_*"),
            *shared_dir.glob("tallyhouse_staging_*"),
        }

    dirs_before = list_temp_dirs()
    with stop_at(warehouse, "copy_tables"), pytest.raises(Stopped):
        run_warehouse(inputs, database, TARGET_TAG)
    assert not spark.catalog.databaseExists(database)
    assert list_temp_dirs() <= dirs_before


def test_warehouse_job_never_drops_database_it_did_not_create(spark, inputs, workspace):
    spark.range(1).write.saveAsTable(workspace.table("precious"))
    with pytest.raises(TableError, match="not made by this job"):
        run_warehouse(inputs, workspace.database, TARGET_TAG)
    assert spark.table(workspace.table("precious")).count() == 1


@pytest.fixture
def store(spark, workspace):
    count_store = WordCountStore.create(spark, workspace.table("counts"))
    for _ in range(2):
        count_store.start_from(from_rows(spark, [("Ebb",)], "line string"))
    return count_store


def ingest_files(store, *files):
    store.add_files(
        from_rows(store.ledger.spark, files, "file_id bigint, content string")
    )


@pytest.mark.parametrize(
    "owner, step",
    [(running_counts, "store_load"), (changelog, "store_load"), (Changelog, "publish")],
)
def test_files_are_counted_once_despite_failures_and_duplicates(store, owner, step):
    with stop_at(owner, step, after=True), pytest.raises(Stopped):
        ingest_files(store, (1, "ebb flow"))
    ingest_files(store)
    ingest_files(store, (1, "ebb flow"), (2, "ebb flow"), (2, "ebb flow"))
    assert sorted(collect_tuples(store.ledger.spark.table(store.counts.name))) == [
        ("ebb", 3),
        ("flow", 2),
    ]
    assert values(store.counted_files(), "file_id") == [1, 2]


def test_file_ingestion_is_incremental_and_idempotent(store, workspace):
    ingest_files(store, (1, "flow"))
    files_before = list_data_files(workspace.path("tables"))
    ingest_files(store, (1, "flow"))
    assert list_data_files(workspace.path("tables")) == files_before
    assert values(store.counts.table.rows(), "word") == ["ebb", "flow"]


def test_merge_upserts_corrections_and_quarantines_invalid_rows_once(
    spark, workspace, awkward_dir
):
    inserts = load(spark, awkward_dir, "weather_inserts")
    readings = CurrentReadings.create(spark, workspace.table("current"))
    for batch in (inserts.filter("row_id >= -1"), inserts):
        readings.merge(batch)
    assert_matches_sql(readings.table.rows(), awkward_dir, weather_sql.CURRENT_READINGS)
    assert values(readings.quarantine.rows(), "row_id") == [1, 2, 3, 7, 8, 9, 10]


def test_replayed_batch_is_read_once_and_writes_nothing(spark, workspace, awkward_dir):
    inserts = load(spark, awkward_dir, "weather_inserts")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    readings = CurrentReadings.create(spark, workspace.table("current"))
    readings.merge(inserts)
    files_before = list_data_files(workspace.path("tables"))
    readings.merge(inserts.mapInArrow(count_rows, inserts.schema))
    assert (list_data_files(workspace.path("tables")), rows_read.value) == (
        files_before,
        inserts.count(),
    )


def test_history_refreshes_only_affected_months_even_after_failure(spark, workspace):
    def refresh(source, *lines):
        history.refresh(
            source, from_rows(spark, enumerate(lines), "line_id bigint, line string")
        )

    history = WeatherHistory.create(spark, workspace.table("history"))
    # The last two lines are deliberately invalid.
    refresh(
        "csv", "5,2024,1,31,10,,,", "5,2024,2,1,20,,,", "5,2024,2,30,0,,,", "cut off"
    )
    correction = (
        '{"station_number":5,"year":2024,"month":2,"day":1,"max_temperature":30}'
    )
    with stop_at(Changelog, "record_changes"), pytest.raises(Stopped):
        refresh("json", correction)
    refresh("json", correction)
    files_before = list_data_files(workspace.path("tables"))
    refresh("csv", "5,2024,2,1,20,,,")
    assert list_data_files(workspace.path("tables")) == files_before
    assert values(spark.table(history.summary.name), "mean_max") == [10, 30]
    assert values(history.summary.table.rows(), "month") == [1, 2, 2]
    assert values(spark.table(history.readings.name), "source") == ["csv", "json"]
    assert values(history.quarantine.rows(), "problem") == [
        "no real date",
        "not 8 CSV fields",
    ]


def test_people_recluster_writes_one_sorted_file(spark, sample_dir):
    (file,) = get_input_files(people_recluster(spark, sample_dir))
    ages = pq.read_table(file)["age"].drop_null().to_pylist()
    assert ages == sorted(ages)


def test_consolidate_sources_is_idempotent(spark, workspace, awkward_dir, tmp_path):
    # The second line of each file is deliberately malformed.
    (tmp_path / "a.json").write_text('{"year":2024}\n{')
    (tmp_path / "a.csv").write_text(",2024,,,,,,\n,")
    inserts = load(spark, awkward_dir, "weather_inserts").filter("row_id = 0")
    paths = str(tmp_path / "a.json"), str(tmp_path / "a.csv")
    for _ in range(2):
        target = consolidate_sources(
            inserts, *paths, workspace.table("weather"), "monday"
        )
    assert values(target.table.rows(), "source") == ["csv", "inserts", "json"]
    quarantined = target.quarantine.rows().select("source", "line")
    assert sorted(collect_tuples(quarantined)) == [("csv", ","), ("json", "{")]


def test_bad_line_report_counts_every_rejected_line(spark, sample_dir):
    report = weather_bad_line_report(spark, sample_dir)
    for source, valid_sql in (
        ("csv", weather_sql.CSV_READINGS),
        ("json", weather_sql.JSON_READINGS),
    ):
        lines = values(load(spark, sample_dir, f"weather_{source}_lines"), "line")
        data_line_count = sum(
            line.strip(" ") != "" and line != HEADER for line in lines
        )
        reported_count = sum(
            values(report.filter(report["source"] == source), "n_lines")
        )
        assert (
            reported_count
            == data_line_count - run_sql(sample_dir, valid_sql).num_rows
            > 0
        )


def test_bad_line_report_lists_each_error_with_an_example(spark, awkward_dir):
    report = collect_tuples(weather_bad_line_report(spark, awkward_dir))
    assert ("json", "rain is not a boolean", 2, 1, '{"rain":"yes"}') in report
    assert (
        "csv",
        "day is not a bigint",
        1,
        1,
        "1,2024,1,7.5,50,,false,false",
    ) in report


def test_append_without_create_requires_existing_table(spark, workspace, awkward_dir):
    readings = load(spark, awkward_dir, "weather_inserts")
    with pytest.raises(TableNotFoundError):
        append_readings(readings, workspace.table("absent"), create=False)


def test_birth_dates_are_reported_if_unparseable_but_not_if_missing(
    spark, workspace, awkward_dir
):
    table = create_people_table(spark, workspace.table("people"))
    reported = ingest_people(table, load(spark, awkward_dir, "people_inserts")).rows()
    assert set(values(reported, "dob")) == set(
        BIRTH_DATES[BIRTH_DATES.index(None) + 1 :]
    )


def test_collect_marks_by_student_returns_lists(spark, awkward_dir):
    marks_by_student = dict(
        collect_tuples(
            collect_marks_by_student(load(spark, awkward_dir, "student_marks"))
        )
    )
    assert marks_by_student["Bo"] == [
        {"subject": "Maths ", "mark": 120},
        {"subject": "maths", "mark": -5},
    ]


@pytest.mark.parametrize("copies", [2, 90], ids=["ordinary", "busy"])
def test_format_marks_preserves_nulls_and_duplicates(spark, small_shards, copies):
    marks = [
        *[("Ada", "Maths", 64)] * copies,
        ("Ada", "Maths", 7),
        ("Ada", None, 100),
        ("ada", "Maths", None),
        ("", "", -1),
        *[(None, None, None)] * 2,
    ]
    assert collect_multiset(
        format_marks_by_student(from_rows(spark, marks, SCHEMAS["student_marks"]))
    ) == {
        ("Ada", copies + 2, "None=100;Maths=7" + ";Maths=64" * copies): 1,
        ("ada", 1, "Maths=None"): 1,
        ("", 1, "=-1"): 1,
        (None, 2, "None=None;None=None"): 1,
    }


def test_format_marks_returns_no_rows_for_empty_input(spark):
    assert (
        collect_tuples(
            format_marks_by_student(from_rows(spark, [], SCHEMAS["student_marks"]))
        )
        == []
    )


@pytest.mark.parametrize("copies", [2, 90], ids=["ordinary", "busy"])
def test_monthly_summary_uses_only_latest_valid_readings(spark, small_shards, copies):
    early = at("2024-03-01T00:00Z")
    late = at("2024-03-02T00:00Z")
    inserts = [
        *[(9, early, 7, 2024, 2, 28, 99.0, -99.0, True, True)] * copies,
        *[(1, late, 7, 2024, 2, 28, 50.0, 30.0, True, False)] * copies,
        (2, late, 7, 2024, 2, 29, 80.0, 0.0, True, True),
        (3, late, 7, 2024, 2, 29, 60.0, None, None, True),
        (4, None, 7, 2024, 2, 3, 9999.9, float("nan"), False, None),
        (5, late, 7, 2024, 2, 30, 70.0, 10.0, True, True),
        (6, late, 7, 2024, 2, None, 70.0, 10.0, True, True),
        (7, late, 7, 2023, 2, 28, None, None, None, None),
        (8, late, 8, 2024, 2, 28, 40.0, 20.0, False, False),
        *[(10, late, None, 2024, 2, 28, 70.0, 10.0, True, True)] * copies,
        (11, late, 7, None, None, 28, 70.0, 10.0, True, True),
    ]
    assert sorted(
        collect_tuples(summarise_months(from_rows(spark, inserts, SENT_COLUMNS)))
    ) == [
        (7, 2023, 2, 1, None, None, None, 0, 0),
        (7, 2024, 2, 3, 55.0, 60.0, 30.0, 1, 1),
        (8, 2024, 2, 1, 40.0, 40.0, 20.0, 0, 0),
    ]


def test_monthly_summary_returns_no_rows_for_empty_input(spark):
    assert collect_tuples(summarise_months(from_rows(spark, [], SENT_COLUMNS))) == []
