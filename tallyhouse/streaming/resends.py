"""Streaming deduplication with bounded state."""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_within_horizon(
    stream: DataFrame,
    id_column: str,
    horizon: timedelta,
    arrived_at: Column | None = None,
) -> DataFrame:
    """Drop rows whose ID already arrived within ``horizon``; older IDs are evicted from state.

    The horizon uses arrival time, which defaults to the batch timestamp. An event-time
    watermark would also drop late rows that are not duplicates.
    """
    arrival_time = F.current_timestamp() if arrived_at is None else arrived_at
    return (
        deduplicate_within_arrow_batches(stream, id_column)
        .withColumn("_arrived_at", arrival_time)
        .withWatermark(
            "_arrived_at", f"{horizon // timedelta(milliseconds=1)} milliseconds"
        )
        .dropDuplicatesWithinWatermark([id_column])
        .drop("_arrived_at")
    )


def deduplicate_within_arrow_batches(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per ID within each Arrow batch, without a shuffle.

    Spark's streaming deduplication has no map-side step, so a producer repeatedly resending one
    row would create a hot key and overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[id_column]
            yield batch.take(pc.index_in(ids.unique(), ids))

    return df.mapInArrow(deduplicate_batches, df.schema)
