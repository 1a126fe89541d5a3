"""Raw datasets for the named queries, each stored as a ``NAME.parquet`` file or directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import instant
from tallyhouse.parallelism import partitions_for, repartition_if_small
from tallyhouse.sources.text_files import write_lines
from tallyhouse.streaming.replay import replay_lines, replay_rows
from tallyhouse.streaming.sinks import StreamConfig
from tallyhouse.workspace import Workspace

WEATHER_SCHEMA = (
    "station_number bigint, year bigint, month bigint, day bigint, "
    "max_temperature double, min_temperature double, rain boolean, snow boolean"
)
ADDRESSES_COLUMN = (
    "addresses struct<ips: array<string>, city: string, postal_code: bigint>"
)
MID_YEAR = datetime(2024, 7, 1, tzinfo=UTC)
FILE_LINES_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "text_lines": FILE_LINES_SCHEMA,
    "text_files": "file_id bigint, content string",
    "documents": "doc_id bigint, text string",
    "contact_emails": "name string, email string",
    "contact_phones": "name string, phone string",
    "student_marks": "student string, subject string, mark bigint",
    "weather_inserts": f"row_id bigint, batch_id bigint, sent_at timestamp, {WEATHER_SCHEMA}",
    "weather_addresses": f"row_id bigint, {WEATHER_SCHEMA}, {ADDRESSES_COLUMN}",
    "weather_json_lines": FILE_LINES_SCHEMA,
    "weather_csv_lines": FILE_LINES_SCHEMA,
    "people_inserts": (
        "name string, age bigint, dob string, "
        "entered_at timestamp, client_time string, received_at timestamp"
    ),
    "questions": "id bigint, tags string, view_count bigint",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw dataset using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def split_by_half_year(
    df: DataFrame, timestamp_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split a dataset into two batches at ``MID_YEAR``. The timestamp must not be null."""
    is_first_half = df[timestamp_col] < instant(MID_YEAR)
    return df.filter(is_first_half), df.filter(~is_first_half)


class JobWorkspace(Workspace):
    """A workspace that exposes a job's raw datasets as DataFrames, files or streams."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, "run")
        self._data_dir = data_dir
        self._stream_partitions = 0

    def rows(self, name: str) -> DataFrame:
        """Read a dataset as a DataFrame."""
        return load(self.spark, self._data_dir, name)

    def files(self, name: str) -> str:
        """Write a dataset's ``line`` column to text files and return their directory."""
        write_lines(
            repartition_if_small(self.rows(name).select("line")), self.path(name)
        )
        return self.path(name)

    def row_stream(self, name: str) -> DataFrame:
        """Replay a dataset as a stream of Parquet files."""
        return replay_rows(self._replayed(name), self.path(name)).rows(SCHEMAS[name])

    def line_stream(self, name: str) -> DataFrame:
        """Replay a dataset of file lines as a stream of text files."""
        return replay_lines(self._replayed(name), self.path(name)).lines()

    @property
    def until_exhausted(self) -> StreamConfig:
        """A stream config that processes all replayed input, with state partitions sized for it."""
        return StreamConfig(self.path("checkpoint"), partitions=self._stream_partitions)

    def _replayed(self, name: str) -> DataFrame:
        df = self.rows(name)
        self._stream_partitions = max(self._stream_partitions, partitions_for(df))
        return df
