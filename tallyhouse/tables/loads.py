"""Load validated JSON or CSV lines into a table and quarantine the invalid ones."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import look_up
from tallyhouse.operators.keyed import count_per_key
from tallyhouse.sources.checked_lines import PROBLEM, CheckedLines
from tallyhouse.tables.arrangement import IngestionTime
from tallyhouse.tables.catalog import Table, create_table, find_table
from tallyhouse.tables.errors import TableError
from tallyhouse.tables.layout import BY_LOAD
from tallyhouse.tables.writes import append_once, append_rows, finish_append, store_load
from tallyhouse.workspace import Workspace

QUARANTINE_SCHEMA = "source string, file_name string, line string, problem string"


@dataclass(frozen=True)
class LoadTarget:
    """A target table for valid rows, paired with a ``NAME_quarantine`` table for invalid lines."""

    table: Table
    quarantine: Table

    @classmethod
    def create(
        cls, spark: SparkSession, name: str, schema: StructType | str
    ) -> "LoadTarget":
        """Open both tables, creating them if they are missing. An existing one keeps its layout."""
        existing = find_table(spark, name)
        return cls.of(
            create_table(spark, name, schema, existing.layout if existing else BY_LOAD)
        )

    @classmethod
    def of(cls, table: Table) -> "LoadTarget":
        """Wrap an existing table of any layout, creating its quarantine table if missing."""
        name = f"{table.name}_quarantine"
        return cls(table, create_table(table.spark, name, QUARANTINE_SCHEMA, BY_LOAD))

    def load(
        self,
        lines: CheckedLines,
        source: str,
        load_id: str,
        ingested_at: IngestionTime = None,
    ) -> None:
        """Append valid rows and quarantine invalid lines. Rerunning a load adds no duplicates.

        If the table is partitioned by load, a rerun replaces the earlier rows; otherwise, the
        first completed load is kept. A failed load leaves the existing rows unchanged.
        ``source`` tags the invalid lines and fills the table's ``source`` column, if it has one
        and the input does not.
        """
        by_load = self.table.layout.by_load
        if not by_load and finish_append(self.table, load_id):
            return
        with Workspace(self.table.spark, "load") as workspace:
            parsed = CheckedLines(workspace.materialize(lines.rows))
            invalid_df, valid_df = (
                df if "source" in df.columns else df.withColumn("source", F.lit(source))
                for df in (parsed.bad, parsed.valid)
            )
            store_load(self.quarantine, invalid_df, load_id)
            write_load = store_load if by_load else append_once
            write_load(self.table, valid_df, load_id, ingested_at=ingested_at)


def load_whole_files(table: Table, lines: CheckedLines) -> DataFrame:
    """Append the fully valid files that are not loaded yet, and return a report on every file.

    The table needs a ``file_name`` column. All new files go into one partition, which is registered
    in the catalog only once complete, so an interruption leaves no file partially loaded. The
    report has ``file_name``, ``status``, ``n_bad_lines`` and ``n_rows_loaded``.
    """
    if not table.layout.by_load or table.layout.partitioning:
        raise TableError(f"{table.name} must be partitioned by load and nothing else")
    with Workspace(table.spark, "load") as workspace:
        lines = CheckedLines(workspace.materialize(lines.rows))
        file_stats_df = Workspace(table.spark).materialize(
            lines.rows.groupBy("file_name").agg(F.count(PROBLEM).alias("n_bad_lines"))
        )
        is_valid = F.col("n_bad_lines") == 0
        loaded_files_df = table.scan().select("file_name").distinct()
        new_files_df = file_stats_df.filter(is_valid).join(
            loaded_files_df, "file_name", "left_anti"
        )
        append_rows(table, look_up(lines.valid, new_files_df, "file_name"))
    return file_stats_df.join(
        count_per_key(table.scan(), "file_name"), "file_name", "left"
    ).select(
        "file_name",
        F.when(is_valid, "loaded").otherwise("failed").alias("status"),
        "n_bad_lines",
        F.zeroifnull("n").alias("n_rows_loaded"),
    )
