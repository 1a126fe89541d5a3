"""Streaming ingestion jobs for weather readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.weather.current import SENT_COLUMNS, CurrentReadings
from tallyhouse.sources.json_lines import check_json_lines
from tallyhouse.streaming.resends import deduplicate_within_horizon
from tallyhouse.streaming.sinks import (
    MicroBatch,
    StreamConfig,
    append_to_table,
    for_each_batch,
)
from tallyhouse.tables.catalog import Table, create_table
from tallyhouse.tables.layout import BY_LOAD, Hours, Layout
from tallyhouse.tables.loads import LoadTarget
from tallyhouse.tables.writes import append_new_rows


def create_unique_readings_table(
    spark: SparkSession, name: str, partition_days: int = 1
) -> Table:
    """Create the target table for ``start_unique_inserts``, partitioned by original send time."""
    layout = Layout(Hours("sent_at", width=24 * partition_days))
    return create_table(spark, name, SENT_COLUMNS, layout)


def start_unique_inserts(
    inserts: DataFrame, table: Table, config: StreamConfig
) -> StreamingQuery:
    """Insert each ``row_id`` once, no matter how late a duplicate arrives.

    Rows are deduplicated against the target table, so the stream is stateless and batches are
    idempotent. Each batch reads IDs only from the ``sent_at`` partitions that its rows fall in.
    """

    def insert_batch(batch: MicroBatch) -> None:
        append_new_rows(table, batch.rows, "row_id")

    return for_each_batch(inserts, insert_batch, config)


def create_recent_readings_table(spark: SparkSession, name: str) -> Table:
    """Create the target table for ``start_recent_inserts``."""
    return create_table(spark, name, SENT_COLUMNS, BY_LOAD)


def start_recent_inserts(
    inserts: DataFrame,
    table: Table,
    config: StreamConfig,
    horizon: timedelta = timedelta(days=1),
) -> StreamingQuery:
    """Append rows, deduplicating by ``row_id`` within ``horizon`` of arrival.

    New rows are never dropped, and the table is never read, so batch cost is independent of
    table size. The trade-off is that a duplicate arriving after the horizon is inserted again.
    """
    return append_to_table(
        deduplicate_within_horizon(inserts, "row_id", horizon), table, config
    )


def start_corrections(
    inserts: DataFrame, current_readings: CurrentReadings, config: StreamConfig
) -> StreamingQuery:
    """Upsert each batch into the current readings. The merge is idempotent, so retries are safe."""
    return for_each_batch(
        inserts, lambda batch: current_readings.merge(batch.rows), config
    )


def start_json_load(
    lines: DataFrame, target: LoadTarget, config: StreamConfig
) -> StreamingQuery:
    """Ingest a stream of JSON lines with one load per micro-batch, quarantining invalid lines."""

    def load_batch(batch: MicroBatch) -> None:
        target.load(
            check_json_lines(batch.rows, target.table.schema), "json", batch.load_id
        )

    return for_each_batch(lines, load_batch, config)
