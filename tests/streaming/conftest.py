from itertools import count

import pytest

from tallyhouse.plans.datasets import SCHEMAS
from tallyhouse.sources.memory import from_rows
from tallyhouse.streaming.sinks import StreamConfig
from tallyhouse.streaming.sources import FileStreamSource


class InboxWriter:
    """Writes one file at a time to a file stream's input directory."""

    def __init__(self, spark, folder, schema=None):
        folder.mkdir()
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.numbers = count()
        source = FileStreamSource(spark, str(folder))
        self.stream = source.rows(schema) if schema else source.lines()

    def send_text(self, content):
        (self.folder / f"{next(self.numbers)}.txt").write_text(content)

    def send(self, *rows):
        rows = from_rows(self.spark, rows, self.schema)
        rows.coalesce(1).write.mode("append").parquet(str(self.folder))


@pytest.fixture
def sender(spark, tmp_path):
    """Return an InboxWriter factory for text files, a named raw dataset or a custom schema."""

    def create_writer(name="lines", schema=None):
        return InboxWriter(spark, tmp_path / name, schema or SCHEMAS.get(name))

    return create_writer


@pytest.fixture
def schedule(tmp_path):
    return StreamConfig(str(tmp_path / "checkpoint"))
