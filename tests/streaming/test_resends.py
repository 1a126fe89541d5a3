from datetime import timedelta

from pyspark.sql import functions as F

from tallyhouse.streaming.resends import (
    deduplicate_within_arrow_batches,
    deduplicate_within_horizon,
)
from tallyhouse.streaming.sinks import append_to_table
from tallyhouse.tables.catalog import create_table
from tallyhouse.tables.layout import BY_LOAD
from tests.helpers import at, values


def test_deduplication_state_expires_only_after_horizon(
    spark, workspace, sender, schedule
):
    source = sender("ids", "id int, arrived timestamp")
    table = create_table(spark, workspace.table("ids"), "id int", BY_LOAD)
    deduplicated_df = deduplicate_within_horizon(
        source.stream, "id", timedelta(hours=1), F.col("arrived")
    )
    for minutes, ids in ((0, [1, 1, 2]), (59, [1]), (300, [3]), (301, [2])):
        source.send(
            *((n, at("2024-01-01 00:00Z") + timedelta(minutes=minutes)) for n in ids)
        )
        query = append_to_table(deduplicated_df, table, schedule)
        query.awaitTermination()
    assert values(table.rows(), "id") == [1, 2, 2, 3]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2


def test_hot_key_is_deduplicated_per_arrow_batch_before_shuffle(spark):
    skewed_df = spark.range(0, 30_000, numPartitions=1).selectExpr(
        "if(id % 1000 = 0, id, 7) AS id"
    )
    assert values(deduplicate_within_arrow_batches(skewed_df, "id"), "id") == [
        0,
        7,
        7,
        7,
        *range(1000, 30_000, 1000),
    ]
