import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.queries import document_shards
from tallyhouse.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.helpers import collect_multiset, get_max_partition_share, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)

KEYS = 40_000


def count_shard_transitions(spark, old_shards, new_shards):
    return collect_multiset(
        spark.range(KEYS).select(
            *(shard_for_key(F.col("id"), shards) for shards in (old_shards, new_shards))
        )
    )


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_tuples(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = collect_multiset(
        spark.range(KEYS).select(shard_for_key(F.col("id"), [1, 0, 3, 0.5, 0.5]))
    )
    fractions = [sizes[(shard,)] / KEYS for shard in range(5)]
    assert fractions == pytest.approx([0.2, 0, 0.6, 0.1, 0.1], rel=0.05)


def test_adding_shard_reassigns_only_its_share_of_keys(spark):
    reassignments = {
        pair: n
        for pair, n in count_shard_transitions(spark, 8, 9).items()
        if pair[0] != pair[1]
    }
    assert set(reassignments) == {(shard, 8) for shard in range(8)}
    assert sum(reassignments.values()) == pytest.approx(KEYS / 9, rel=0.05)


def test_removing_shard_reassigns_only_its_keys(spark):
    assert set(count_shard_transitions(spark, 3, [1, 0, 1])) == {
        (0, 0),
        (2, 2),
        (1, 0),
        (1, 2),
    }


@pytest.mark.parametrize("shards", [0, [], [0, 0], [1, -1]])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError):
        shard_for_key(F.lit(1), shards)


def test_assigns_every_sample_document_to_a_shard(spark, sample_dir, sample_texts):
    sharded_df = document_shards(spark, sample_dir)
    assert sorted(
        collect_tuples(sharded_df.select("doc_id", "size", "text_crc32"))
    ) == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in sample_texts.items()
    ]
    assert sharded_df.filter(
        "shard NOT BETWEEN 0 AND 7 OR grown_shard NOT IN (shard, 8)"
    ).isEmpty()
    assert_contiguous_slots(sharded_df)


def test_slots_are_contiguous_with_edge_cases_and_hot_key(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = [*EDGE_CASE_ROWS, *[(77, "copy")] * 2000]
    sharded_df = assign_shards(
        with_conflicting_columns(create_documents_df(spark, rows, 8), "shard", "slot"),
        3,
    )
    assert_conflicting_columns_preserved(sharded_df)
    assert get_max_partition_share(sharded_df) < 0.6
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_multiset(stored_df.select("doc_id", "text")) == Counter(rows)
    assert stored_df.select("doc_id", "shard").distinct().count() == len(dict(rows))
    assert_contiguous_slots(stored_df)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, []), 8).isEmpty()
