"""Replay stored rows through a streaming job for backfills or testing."""

import math

from pyspark.sql import DataFrame

from tallyhouse.parallelism import get_core_count, repartition_if_small
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.text_files import write_lines
from tallyhouse.streaming.sources import FileStreamSource

DEFAULT_NUM_BATCHES = 3
# Cap the micro-batch size to limit reprocessing after a restart. Large inputs use more batches.
MAX_FILES_PER_CORE = 16


def replay_rows(
    df: DataFrame, folder: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> FileStreamSource:
    """Stage rows as Parquet in a new directory, to stream in about ``num_batches`` batches."""
    _repartition_for_batches(df, num_batches).write.parquet(folder)
    return _build_file_source(df, folder, num_batches)


def replay_lines(
    lines: DataFrame, folder: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> FileStreamSource:
    """Stage ``line`` as text in a new directory, to stream in about ``num_batches`` batches."""
    write_lines(_repartition_for_batches(lines.select("line"), num_batches), folder)
    return _build_file_source(lines, folder, num_batches)


def _repartition_for_batches(df: DataFrame, num_batches: int) -> DataFrame:
    return repartition_if_small(
        df, num_batches * math.ceil(get_core_count(df.sparkSession) / num_batches)
    )


def _build_file_source(
    df: DataFrame, folder: str, num_batches: int
) -> FileStreamSource:
    spark = df.sparkSession
    files_per_batch = math.ceil(Folder(spark, folder).count("part-*") / num_batches)
    return FileStreamSource(
        spark, folder, min(files_per_batch, MAX_FILES_PER_CORE * get_core_count(spark))
    )
