"""UTF-8 text I/O, one row per line. Outputs are directories of part files written in parallel."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.routing import TaggedOutputs
from tallyhouse.session import configured
from tallyhouse.sources.filesystem import Folder

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# monotonically_increasing_id stores a row's position within its partition in the lower 33 bits.
ROWS_PER_TASK_ID = 1 << 33
# Matches the files and directories left by a completed or interrupted write.
OUTPUT_GLOB = "{part-*.txt*,tag=*,_SUCCESS,_temporary,__magic*,.spark-staging-*}"


def read_lines(
    spark: SparkSession,
    path: str | Sequence[str],
    *,
    delimiter: str | None = None,
    with_file_name: bool = False,
) -> DataFrame:
    """Recursively read the files at a path or glob into a ``line`` column, including empty lines.

    Lines end with LF, CRLF or a lone CR, unless ``delimiter`` specifies another separator.
    """
    df = spark.read.text(path, lineSep=delimiter, recursiveFileLookup=True)
    metadata_columns = (
        [F.col("_metadata.file_path").alias("file_name")] if with_file_name else []
    )
    return df.select(*metadata_columns, F.col("value").alias("line"))


def write_lines(df: DataFrame, folder: str, line: Column | str = "line") -> None:
    """Write one line per row, overwriting any previous output in ``folder``."""
    _require_safe_overwrite(df.sparkSession, folder)
    lines = (
        df.select(line)
        .toDF("line")
        .select(_escape_leading_bom(F.col("line").cast("string")))
    )
    lines.write.mode("overwrite").option("maxRecordsPerFile", 0).text(folder)


def write_whole_texts(
    df: DataFrame, folder: str, content_column: str = "content"
) -> None:
    """Concatenate documents into a few large files, preserving their line endings.

    Reading the files back yields the lines of every document; no line spans two documents.
    """
    # The writer appends LF, which restores a stripped trailing LF or turns a trailing CR into CRLF.
    write_lines(
        df.filter(F.col(content_column) != ""),
        folder,
        F.regexp_replace(content_column, r"\n\z", ""),
    )


def write_outputs(
    outputs: TaggedOutputs, folder: str, line: Column | str = "line"
) -> None:
    """Write each output to its own ``tag=NAME`` partition, overwriting any previous run.

    The input is read once and all outputs are committed together. Empty outputs also get a
    directory.
    """
    spark = outputs.rows.sparkSession
    _require_safe_overwrite(spark, folder)
    tagged_df = outputs.rows.select(
        F.col(outputs.tag_column).cast("string").alias("tag"), line
    )
    writer = tagged_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    with enable_concurrent_writers(outputs):
        writer.partitionBy("tag").text(folder)
    for tag in outputs:
        Folder(spark, f"{folder}/tag={tag}").create()


def enable_concurrent_writers(outputs: TaggedOutputs) -> AbstractContextManager:
    """Allow each task one open file writer per output to avoid sorting rows by tag."""
    # Null tags need a writer too, and Spark falls back to sorting as soon as the limit is reached.
    settings = {"spark.sql.maxConcurrentOutputFileWriters": len(outputs) + 2}
    return configured(outputs.rows.sparkSession, settings)


def read_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``tag`` and ``line`` of all batch or streaming outputs under ``folder``."""
    df = spark.read.text(folder)
    # If all outputs are empty, partition discovery has no files to infer the tag column from.
    tag = F.col("tag") if "tag" in df.columns else F.lit(None)
    return df.select(tag.cast("string").alias("tag"), F.col("value").alias("line"))


def _require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if the path contains anything but previous output, so a typo cannot cause data loss."""
    folder = Folder(spark, path)
    if not (folder.is_empty() or 0 < folder.count(OUTPUT_GLOB) == folder.count("*")):
        raise FileExistsError(f"{path} holds files that are not an earlier output")


def _escape_leading_bom(line: Column) -> Column:
    """Double a leading byte order mark on a file's first line, because readers strip one."""
    is_first_line = F.monotonically_increasing_id() % ROWS_PER_TASK_ID == 0
    return F.when(
        is_first_line & line.startswith(BYTE_ORDER_MARK),
        F.concat(F.lit(BYTE_ORDER_MARK), line),
    ).otherwise(line)
