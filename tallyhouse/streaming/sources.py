"""File-based Structured Streaming sources."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory of fully written files, with an optional file limit per micro-batch."""

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    def lines(self) -> DataFrame:
        """Stream incoming text files as ``file_name`` and ``line`` columns."""
        return (
            self._reader()
            .text(self.folder)
            .select(
                F.col("_metadata.file_path").alias("file_name"),
                F.col("value").alias("line"),
            )
        )

    def rows(self, schema: StructType | str) -> DataFrame:
        """Stream incoming Parquet files with the given schema."""
        return self._reader().schema(schema).parquet(self.folder)

    def _reader(self) -> DataStreamReader:
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default Spark ignores a file that is a week older than the newest one it has seen.
        return reader.option("maxFileAge", "36500d")
