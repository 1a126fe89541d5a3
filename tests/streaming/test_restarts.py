"""Check that a failure between a batch write and its checkpoint commit leaves results unchanged.

The contacts and malformed lines in this module are synthetic test data.
"""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.contacts import directory
from tallyhouse.plans.marks import streams as marks
from tallyhouse.plans.people import entry_counts, storage
from tallyhouse.plans.text import streams as text
from tallyhouse.plans.text.running_counts import create_word_counts_table
from tallyhouse.plans.weather import streams as weather
from tallyhouse.plans.weather.current import CurrentReadings
from tallyhouse.sources.memory import from_rows
from tallyhouse.sources.text_files import read_outputs
from tallyhouse.streaming import sinks
from tallyhouse.tables import changelog, loads
from tallyhouse.tables.changelog import Changelog
from tallyhouse.tables.loads import LoadTarget
from tests.helpers import (
    at,
    collect_multiset,
    collect_tuples,
    count_scanned_partitions,
    stop_at,
    values,
)

CHANGELOG_FAILURE_POINTS = {
    "before the commit": (changelog, "store_load"),
    "after the commit": (Changelog, "record_changes"),
}


def interrupt_and_restart_stream(start_query, owner, step):
    """Fail a stream just after `owner.step` in its next batch, then restart it and let it finish."""
    with stop_at(owner, step, after=True), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()


def make_person_row(name, received_at, entered_at=None):
    return (
        name,
        30,
        "1994-04-01",
        entered_at and at(entered_at),
        None,
        at(received_at),
    )


def make_reading_row(row_id, sent_at):
    return (row_id, 0, at(sent_at), *[None] * 8)


@pytest.mark.parametrize("stop", CHANGELOG_FAILURE_POINTS)
@pytest.mark.parametrize("steps_per_snapshot", [1, 16])
def test_word_counts_recover_after_restart(
    spark, workspace, sender, schedule, stop, steps_per_snapshot
):
    source, counts = sender(), create_word_counts_table(
        spark, workspace.table("counts")
    )
    counts = replace(counts, steps_per_snapshot=steps_per_snapshot)
    for content in ("Ebb and flow", "ebb EBB tide"):
        source.send_text(content)
        interrupt_and_restart_stream(
            lambda: text.start_word_count(source.stream, counts, schedule),
            *CHANGELOG_FAILURE_POINTS[stop],
        )
    counts_df = spark.table(counts.name)
    assert sorted(collect_tuples(counts_df)) == [
        ("and", 1),
        ("ebb", 3),
        ("flow", 1),
        ("tide", 1),
    ]


def test_student_means_recover_after_restart(spark, workspace, sender, schedule):
    source = sender("student_marks")
    means = marks.get_or_create_student_means_table(spark, workspace.table("m"))
    for rows in ([(None, "Maths", 10), ("Ada", None, None)], [(None, "Art", 40)] * 2):
        source.send(*rows)
        interrupt_and_restart_stream(
            lambda: marks.start_student_means_stream(source.stream, means, schedule),
            changelog,
            "store_load",
        )
    assert collect_tuples(spark.table(means.name).orderBy("student")) == [
        (None, 3, 30.0),
        ("Ada", 0, 0.0),
    ]


def test_entry_counts_include_rows_arriving_months_late(
    spark, workspace, sender, schedule
):
    source = sender("people_inserts")
    counts = entry_counts.get_or_create_entry_counts_table(
        spark, workspace.table("counts")
    )
    for received_at in ("2024-03-31 01:30Z", "2024-10-27 00:00Z"):
        source.send(
            make_person_row("Ada", received_at, "2024-03-31 00:30Z"),
            make_person_row("Bo", received_at),
        )
        entry_counts.start_entry_counts_stream(
            source.stream, counts, schedule
        ).awaitTermination()
    assert collect_tuples(spark.table(counts.name)) == [(at("2024-03-31 00:00Z"), 2, 1)]


@pytest.mark.parametrize("stop", CHANGELOG_FAILURE_POINTS)
def test_contact_directory_recovers_after_restart(
    spark, workspace, sender, schedule, stop
):
    emails = sender("contact_emails")
    phones = sender("contact_phones")
    store = directory.StoredDirectory.create(spark, workspace.table("directory"))

    def start_query():
        return store.start(
            directory.union_contacts(emails.stream, phones.stream), schedule
        )

    emails.send(("Ada", "z@mail.example"), (None, None), ("Bo", "b@mail.example"))
    start_query().awaitTermination()
    emails.send(("Ada", "a@mail.example"), (None, None))
    phones.send(("Ada", "555-0100"))
    interrupt_and_restart_stream(start_query, *CHANGELOG_FAILURE_POINTS[stop])
    assert values(spark.table(store.entries.name), "line") == [
        "Ada : ['a@mail.example', 'z@mail.example'] - ['555-0100']",
        "Bo : ['b@mail.example'] - []",
        "None : [None, None] - []",
    ]


def test_single_name_batch_scans_one_item_bucket(spark, workspace, sender, schedule):
    source = sender("items", "kind string, name string, contact string")
    store = directory.StoredDirectory.create(
        spark, workspace.table("directory"), buckets=8
    )
    source.send(*[("phone", f"name {n}", "555-0100") for n in range(100)] * 2)
    store.start(source.stream, schedule).awaitTermination()
    batch = from_rows(spark, [("email", "name 7", None, 1)], directory.ITEM_SCHEMA)
    items = store.items_named_like(batch)
    assert collect_tuples(items.select("name", "copies")) == [("name 7", 2)]
    assert (count_scanned_partitions(items), len(store.items.partitions())) == (1, 8)


def test_corrections_upsert_recovers_after_restart(spark, workspace, sender, schedule):
    source = sender("weather_inserts")
    readings = CurrentReadings.create(spark, workspace.table("c"))

    def make_dated_reading(row_id, sent_at):
        return (row_id, 0, at(sent_at), 5, 2024, 1, 1, *[None] * 4)

    first = make_dated_reading(1, "2024-01-02 00:00Z")
    undated = make_reading_row(9, "2024-01-02 00:00Z")
    updates = [
        make_dated_reading(2, "2024-02-01 00:00Z"),
        make_dated_reading(3, "2024-01-01 00:00Z"),
    ]
    for rows in ([first, undated], [*updates, first, undated]):
        source.send(*rows)
        interrupt_and_restart_stream(
            lambda: weather.start_corrections(source.stream, readings, schedule),
            CurrentReadings,
            "merge",
        )
    assert values(readings.table.rows(), "row_id") == [2]
    assert values(readings.quarantine.rows(), "row_id") == [9]


def test_hourly_load_preserves_existing_rows(spark, workspace, sender, schedule):
    source = sender("people_inserts")
    table = storage.create_people_table(
        spark, workspace.table("p"), storage.BY_INGESTION_HOUR_AND_BATCH
    )
    storage.insert_people(
        table,
        from_rows(spark, [make_person_row("A", "2024-03-31 00:10Z")], source.schema),
    )
    for rows in (
        [make_person_row("B", "2024-03-31 05:00Z")],
        [make_person_row("C", "2024-03-31 00:20Z")] * 2,
    ):
        source.send(*rows)
        interrupt_and_restart_stream(
            lambda: storage.start_hourly_load(source.stream, table, schedule),
            sinks,
            "store_load",
        )
    hours = [
        (name, pt.hour)
        for name, pt in collect_tuples(table.scan().select("name", "pt"))
    ]
    assert sorted(hours) == [("A", 0), ("B", 5), ("C", 0), ("C", 0)]


def test_unique_inserts_deduplicate_across_restarts(spark, workspace, sender, schedule):
    source = sender("weather_inserts")
    table = weather.create_unique_readings_table(spark, workspace.table("weather"))
    first = make_reading_row(1, "2024-06-01 00:00Z")
    latest = make_reading_row(2, "2024-12-01 00:00Z")
    for rows in (
        [first, first, latest],
        [first, make_reading_row(3, "2001-01-01 00:00Z")],
    ):
        source.send(*rows)
        interrupt_and_restart_stream(
            lambda: weather.start_unique_inserts(source.stream, table, schedule),
            weather,
            "append_new_rows",
        )
    assert values(table.rows(), "row_id") == [1, 2, 3]


def test_json_load_recovers_from_failure_between_table_writes(
    spark, workspace, sender, schedule
):
    source = sender()
    target = LoadTarget.create(spark, workspace.table("years"), "year bigint")
    for content in ('{"year":"1"}\n{"year":', '{"year":1}\n[]'):
        source.send_text(content)
        interrupt_and_restart_stream(
            lambda: weather.start_json_load(source.stream, target, schedule),
            loads,
            "store_load",
        )
    assert values(target.table.rows(), "year") == [1, 1]
    assert values(target.quarantine.rows(), "line") == ["[]", '{"year":']


def test_word_routing_recovers_after_restart(spark, sender, schedule, tmp_path):
    source, output_dir = sender(), tmp_path / "routed"
    source.send_text("oak timber")
    text.start_word_routing(source.stream, str(output_dir), schedule).awaitTermination()
    # Simulate a crash: the batch has no commit marker and a failed task left an orphan file.
    for marker in (tmp_path / "checkpoint" / "commits").iterdir():
        marker.unlink()
    (output_dir / "tag=Short_Words" / "part-abandoned.txt").write_text("oak\n")
    source.send_text("oak")
    text.start_word_routing(source.stream, str(output_dir), schedule).awaitTermination()
    assert collect_multiset(read_outputs(spark, str(output_dir))) == Counter(
        {
            ("Short_Words", "oak"): 2,
            ("Start_With", "oak"): 2,
            ("Long_Words", "timber"): 1,
        }
    )


def test_recent_inserts_keep_late_rows_and_drop_duplicates(
    spark, workspace, sender, schedule
):
    source = sender("weather_inserts")
    table = weather.create_recent_readings_table(spark, workspace.table("weather"))
    latest = make_reading_row(1, "2024-12-01 00:00Z")
    for rows in ([latest, latest], [latest, make_reading_row(2, "2001-01-01 00:00Z")]):
        source.send(*rows)
        interrupt_and_restart_stream(
            lambda: weather.start_recent_inserts(source.stream, table, schedule),
            sinks,
            "store_load",
        )
    assert values(table.rows(), "row_id") == [1, 2]
