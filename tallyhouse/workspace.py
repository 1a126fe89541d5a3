"""Scratch space in the folder that the cluster shares, named by ``spark.checkpoint.dir``.

Intermediate results are written there, never to an executor's disk, so they outlive executors.
"""

import atexit
import tempfile
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local
from tallyhouse.sources.filesystem import Folder
from tallyhouse.tables.catalog import create_database

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(sc):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def generate_unique_name(prefix: str) -> str:
    """Generate a directory or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


class Workspace:
    """A temporary directory for one run's files, with a lazily created database inside it.

    The directory is deleted by ``discard``, at the end of a ``with`` block, or otherwise when the
    application exits.
    """

    def __init__(self, spark: SparkSession, label: str = "scratch"):
        self.spark = spark
        self._name = generate_unique_name(f"tallyhouse_{label}")
        self._folder = Folder(spark, f"{get_shared_folder(spark)}/{self._name}")
        self._remove_folder = self._folder.create_temporary()

    def path(self, name: str) -> str:
        """Return the path of a subdirectory of the workspace."""
        return f"{self._folder.path}/{name}"

    def table(self, name: str) -> str:
        """Return the qualified name of a table in the workspace's database."""
        return f"{self.database}.{name}"

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame and read it back to truncate lineage and give Spark size statistics."""
        path = self.path(generate_unique_name("rows"))
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def discard(self) -> None:
        """Delete the workspace, invalidating any DataFrames that read from it."""
        if "database" in vars(self):
            self.spark.sql(f"DROP DATABASE IF EXISTS {self._name} CASCADE")
        self._remove_folder()

    @cached_property
    def database(self) -> str:
        """The name of the workspace's database, which is created on first use."""
        create_database(self.spark, self._name, location=self.path("tables"))
        if self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            # A persistent metastore would still list the database after its files are deleted.
            atexit.register(lambda: SparkSession.getActiveSession() and self.discard())
        return self._name

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()
