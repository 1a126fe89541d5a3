"""Structured Streaming sinks.

On restart, Spark replays the uncommitted micro-batch with the same batch ID and rows. Every sink
here is idempotent, which gives exactly-once results.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.operators.routing import TaggedOutputs
from tallyhouse.parallelism import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions
from tallyhouse.session import configured
from tallyhouse.sources.text_files import enable_concurrent_writers
from tallyhouse.tables.catalog import Table
from tallyhouse.tables.changelog import Changelog
from tallyhouse.tables.errors import TableError
from tallyhouse.tables.writes import store_load
from tallyhouse.workspace import Workspace

STREAM_PROPERTY = "tallyhouse.stream"


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger settings for a streaming query.

    If ``every`` is an interval such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes the available data and stops; the next run resumes from the checkpoint.
    ``partitions`` overrides the session's shuffle partition count, which determines the number of
    state partitions and is fixed on the first run.
    """

    checkpoint: str
    every: str | None = None
    partitions: int | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query from the writer with these settings."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        # A streaming query copies the session config at startup, so a temporary override is enough.
        with configured(
            spark,
            {SHUFFLE_PARTITIONS_KEY: self.partitions or get_shuffle_partitions(spark)},
        ):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. ``stream_id`` is stable for the lifetime of the checkpoint."""

    rows: DataFrame
    number: int
    stream_id: str

    @property
    def load_id(self) -> str:
        """An idempotency key that is unique across batches and streams, and stable on replay."""
        return f"{self.stream_id}-{self.number}"


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[MicroBatch], None],
    config: StreamConfig,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler``, which must be idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(MicroBatch(batch_df, batch_id, stream_id))

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    return config.start(stream_df.sparkSession, writer)


def append_to_table(
    stream_df: DataFrame,
    table: Table,
    config: StreamConfig,
    ingested_at: Column | None = None,
) -> StreamingQuery:
    """Append each micro-batch as one load. ``ingested_at`` defaults to the batch timestamp."""
    ingestion_time = F.current_timestamp() if ingested_at is None else ingested_at

    def write_batch(batch: MicroBatch) -> None:
        store_load(table, batch.rows, batch.load_id, ingested_at=F.col("_ingested_at"))

    return for_each_batch(
        stream_df.withColumn("_ingested_at", ingestion_time), write_batch, config
    )


def write_to_changelog(
    stream_df: DataFrame,
    changelog: Changelog,
    config: StreamConfig,
    compute_changes: Callable[[MicroBatch, Workspace], DataFrame] | None = None,
) -> StreamingQuery:
    """Commit each micro-batch as one changelog step.

    By default the stream must be an aggregation whose batches contain the updated rows.
    Alternatively, ``compute_changes`` derives those rows from each batch, using a temporary
    workspace that is kept until they are committed.
    """

    def commit_batch(batch: MicroBatch) -> None:
        _bind_to_stream(changelog, batch.stream_id)
        if batch.number < changelog.next_step():
            # Already committed, but a stateful query only saves its state if the batch is consumed.
            batch.rows.write.format("noop").mode("append").save()
            changelog.publish()
        elif compute_changes is None:
            changelog.record_changes(batch.number, batch.rows)
        else:
            with Workspace(stream_df.sparkSession) as workspace:
                changelog.record_changes(
                    batch.number, compute_changes(batch, workspace)
                )

    return for_each_batch(stream_df, commit_batch, config, mode="update")


def append_to_outputs(
    outputs: TaggedOutputs,
    folder: str,
    config: StreamConfig,
    line_col: Column | str = "line",
) -> StreamingQuery:
    """Append each output as text to its own ``tag=NAME`` partition directory.

    All outputs share one commit log, so they always expose the same batches. Read them with
    ``read_outputs``, which uses that log to skip files left by failed attempts.
    """
    tagged_df = outputs.rows.select(
        F.col(outputs.tag_column).cast("string").alias("tag"), line_col
    )
    writer = tagged_df.writeStream.format("text").partitionBy("tag")
    with enable_concurrent_writers(outputs):
        return config.start(tagged_df.sparkSession, writer.option("path", folder))


def _bind_to_stream(changelog: Changelog, stream_id: str) -> None:
    """Tie a changelog to one stream, since batch numbers mean nothing under another checkpoint."""
    if changelog.table.properties().get(STREAM_PROPERTY) == stream_id:
        return
    if changelog.next_step() > 0:
        raise TableError(f"{changelog.name} was filled from another checkpoint")
    changelog.table.set_properties({STREAM_PROPERTY: stream_id})
