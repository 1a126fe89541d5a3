from dataclasses import replace

import pytest

from tallyhouse.sources.memory import from_rows
from tallyhouse.tables import changelog
from tallyhouse.tables.changelog import Changelog, step_name
from tallyhouse.tables.errors import TableError
from tallyhouse.tables.reads import preview_table
from tests.helpers import (
    Stopped,
    collect_multiset,
    collect_tuples,
    count_scanned_partitions,
    stop_at,
    values,
)


@pytest.fixture
def log(spark, workspace):
    base_log = Changelog.create(
        spark, workspace.table("log"), "key string, n int", ["key"]
    )
    return replace(base_log, steps_per_snapshot=3)


def record_changes(log, step, changes):
    log.record_changes(
        step, from_rows(log.table.spark, changes.items(), log.table.schema)
    )


def test_changelog_returns_latest_row_per_key(log):
    expected = {}
    assert collect_tuples(log.current()) == []
    for step, changes in enumerate(
        [{"a": 1, None: 1}, {"b": 2}, {}, {None: 4}, {"a": None}]
    ):
        record_changes(log, step, changes)
        expected |= changes
        assert sorted(collect_tuples(log.current()), key=str) == sorted(
            expected.items(), key=str
        )
        assert collect_multiset(log.table.spark.table(log.name)) == collect_multiset(
            log.current()
        )
    assert count_scanned_partitions(log.current()) == 2
    assert log.table.scan().filter(f"load_id = '{step_name(4)}'").count() == 1


def test_dropping_superseded_partitions_preserves_current_rows(log):
    for step in range(5):
        record_changes(log, step, {f"key {step}": step})
    superseded = log.superseded_partitions()
    assert sorted(spec["load_id"] for spec in superseded) == list(
        map(step_name, range(3))
    )
    log.table.drop_partitions(superseded)
    assert values(log.current(), "n") == list(range(5))


def test_uncommitted_step_is_not_visible(log):
    record_changes(log, 0, {"a": 1})
    with stop_at(changelog, "store_load", after=True), pytest.raises(Stopped):
        record_changes(log, 1, {"a": 2})
    assert (
        collect_tuples(log.current())
        == collect_tuples(log.table.spark.table(log.name))
        == [("a", 1)]
    )
    record_changes(log, 1, {})
    assert collect_tuples(log.current()) == [("a", 1)]


@pytest.mark.parametrize("step", [0, 2])
def test_steps_cannot_be_repeated_or_skipped(log, step):
    record_changes(log, 0, {"a": 1})
    with pytest.raises(TableError, match="expects step 1"):
        record_changes(log, step, {"a": 2})


def test_reopening_changelog_refreshes_view_after_interrupted_publish(spark, log):
    record_changes(log, 0, {"a": 1})
    with stop_at(Changelog, "publish"), pytest.raises(Stopped):
        record_changes(log, 1, {"a": 2})
    Changelog.create(spark, log.name, log.table.schema, log.keys)
    assert collect_tuples(preview_table(spark, log.name)) == [(1, "a", 2, 1)]


def test_create_rejects_existing_non_changelog_table(spark, table_of):
    with pytest.raises(TableError, match="not a changelog"):
        Changelog.create(spark, table_of([(1,)]).name, "n bigint", ["n"])
