import os

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.text import streams as text
from tallyhouse.plans.text.running_counts import create_word_counts_table
from tallyhouse.streaming.replay import replay_rows
from tallyhouse.streaming.sinks import StreamConfig, append_to_table, for_each_batch
from tallyhouse.tables.catalog import create_table
from tallyhouse.tables.layout import BY_LOAD
from tests.helpers import values


def test_ingests_file_with_old_modification_time(spark, workspace, sender, tmp_path):
    source = sender()
    table = create_table(spark, workspace.table("lines"), "line string", BY_LOAD)
    query = append_to_table(
        source.stream, table, StreamConfig(str(tmp_path / "c"), "0 seconds")
    )
    try:
        for content, file_times in (("new", None), ("old", (0, 0))):
            (tmp_path / "draft").write_text(content)
            os.utime(tmp_path / "draft", file_times)
            (tmp_path / "draft").rename(source.folder / content)
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(table.rows(), "line") == ["new", "old"]


def test_rejects_new_checkpoint_for_existing_counts(spark, workspace, sender, tmp_path):
    source = sender()
    counts = create_word_counts_table(spark, workspace.table("counts"))
    source.send_text("ebb")
    old_config, new_config = (
        StreamConfig(str(tmp_path / name)) for name in ("first", "second")
    )
    text.start_word_count(source.stream, counts, old_config).awaitTermination()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        text.start_word_count(source.stream, counts, new_config).awaitTermination()


def test_stream_config_sets_state_partitions_without_changing_session(
    spark, workspace, sender
):
    source = sender()
    counts = create_word_counts_table(spark, workspace.table("counts"))
    source.send_text("ebb")
    config = StreamConfig(workspace.path("checkpoint"), partitions=2)
    query = text.start_word_count(source.stream, counts, config)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 2


def test_replay_delivers_all_rows_in_multiple_batches(spark, workspace, schedule):
    stream = replay_rows(spark.range(100), workspace.path("inbox")).rows("id bigint")
    batch_sizes = []
    query = for_each_batch(
        stream, lambda batch: batch_sizes.append(batch.rows.count()), schedule
    )
    query.awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes)) == (3, 100)
