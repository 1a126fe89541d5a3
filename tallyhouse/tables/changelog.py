"""A merge-on-read table with one current row per key, upserted in numbered, atomic steps.

A step writes only the changed rows, so its cost scales with the delta rather than the table size.
Periodically a step writes a full snapshot instead, which limits read amplification. A step is
committed by setting a table property to its number; until then, a retry simply overwrites it.

Steps are stored in the table ``NAME_changes``. ``NAME`` itself is a deduplicated view of the
current rows, so readers that query it by name get one row per key.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import semi_join
from tallyhouse.operators.keyed import latest_per_key
from tallyhouse.tables.catalog import Partition, Table, create_table, quoted
from tallyhouse.tables.errors import TableError
from tallyhouse.tables.layout import BY_LOAD, LOAD_ID
from tallyhouse.tables.writes import store_load

LAST_STEP_PROPERTY = "tallyhouse.last_step"
SNAPSHOT_PROPERTY = "tallyhouse.snapshot_step"
NO_STEP = -1


def step_name(step: int) -> str:
    """Return a step's load ID, zero-padded so that IDs sort in numeric order."""
    return f"step{step:012d}"


@dataclass(frozen=True)
class Changelog:
    """The latest row per key, backed by a table of deltas and snapshots."""

    name: str
    table: Table
    keys: Sequence[str]
    steps_per_snapshot: int = 16

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
    ) -> "Changelog":
        """Open the named changelog, creating its table and view if they do not exist."""
        if spark.catalog.tableExists(name) and not spark.catalog.tableExists(
            f"{name}_changes"
        ):
            raise TableError(f"{name} exists and is not a changelog")
        changelog = cls(
            name, create_table(spark, f"{name}_changes", schema, BY_LOAD), keys
        )
        changelog.publish()
        return changelog

    def next_step(self) -> int:
        """Return the next step number to commit, starting at 0."""
        return self._position()[1] + 1

    def current(self, wanted: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally only for the keys in ``wanted``.

        Keys are filtered before deduplication to avoid shuffling the other rows.
        """
        snapshot_step, last_step = self._position()
        df = self.table.scan().filter(
            F.col(LOAD_ID).between(step_name(snapshot_step), step_name(last_step))
        )
        if wanted is not None:
            df = semi_join(df, wanted.select(*self.keys))
        if snapshot_step < last_step:
            df = latest_per_key(df, self.keys, [LOAD_ID])
        return df.select(*self.table.schema.names)

    def publish(self) -> None:
        """Update the view to the last committed step. Every commit does this unless interrupted."""
        spark, (snapshot_step, last_step) = self.table.spark, self._position()
        step_filter = f"{LOAD_ID} BETWEEN '{step_name(snapshot_step)}' AND '{step_name(last_step)}'"
        from_clause = f"{quoted(self.table.name)} WHERE {step_filter}"
        if snapshot_step < last_step:
            window_spec = f"PARTITION BY {', '.join(map(quoted, self.keys))} ORDER BY {LOAD_ID} DESC"
            from_clause = f"(SELECT *, row_number() OVER ({window_spec}) _place FROM {from_clause}) WHERE _place = 1"
        columns = ", ".join(map(quoted, self.table.schema.names))
        command = "ALTER" if spark.catalog.tableExists(self.name) else "CREATE"
        spark.sql(
            f"{command} VIEW {quoted(self.name)} AS SELECT {columns} FROM {from_clause}"
        )

    def record_changes(self, step: int, changes_df: DataFrame) -> None:
        """Upsert ``changes_df``, which must have at most one row per key."""
        snapshot_step, _ = self._position()
        if snapshot_step == NO_STEP:
            self.record_snapshot(step, changes_df)
        elif step - snapshot_step < self.steps_per_snapshot:
            self._commit(step, changes_df, snapshot_step)
        else:
            current_df = self.current().withColumn("_is_new", F.lit(False))
            updates_df = changes_df.select(
                *self.table.schema.names, F.lit(True).alias("_is_new")
            )
            self.record_snapshot(
                step,
                latest_per_key(current_df.union(updates_df), self.keys, ["_is_new"]),
            )

    def record_snapshot(self, step: int, rows: DataFrame) -> None:
        """Replace the current contents with ``rows``, which must have at most one row per key."""
        self._commit(step, rows, snapshot=step)

    def superseded_partitions(self) -> list[Partition]:
        """List partitions older than the latest snapshot, which can be dropped to free space."""
        snapshot_load_id = step_name(self._position()[0])
        return [
            partition
            for partition in self.table.partitions()
            if partition[LOAD_ID] < snapshot_load_id
        ]

    def _commit(self, step: int, rows: DataFrame, snapshot: int) -> None:
        if step != self.next_step():
            raise TableError(f"{self.name} expects step {self.next_step()}, not {step}")
        store_load(self.table, rows, step_name(step))
        self.table.set_properties(
            {LAST_STEP_PROPERTY: str(step), SNAPSHOT_PROPERTY: str(snapshot)}
        )
        self.publish()

    def _position(self) -> tuple[int, int]:
        """Return the step numbers of the latest snapshot and the latest commit."""
        properties = {
            SNAPSHOT_PROPERTY: NO_STEP,
            LAST_STEP_PROPERTY: NO_STEP,
        } | self.table.properties()
        return int(properties[SNAPSHOT_PROPERTY]), int(properties[LAST_STEP_PROPERTY])
