"""Stage writes as table versions, so that a failed write never loses existing rows.

Spark's built-in overwrite deletes before it writes. Here, new rows are staged in a separate
directory under the table's ``_versions``, and the catalog is updated only once that write is
complete. Replaced files remain available to active readers until they are expired.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tallyhouse.sources.filesystem import Folder
from tallyhouse.tables.catalog import VERSIONS_FOLDER, Partition, Table, parse_partition

# Cleanup callbacks for the version directories this process created. It never deletes any others.
_cleanup_callbacks: dict[str, Callable[[], object]] = {}


@dataclass(frozen=True)
class Version:
    """A fully written directory of table data, which may or may not be committed yet."""

    table: Table
    name: str

    @classmethod
    def write(cls, table: Table, prepared_df: DataFrame) -> "Version":
        """Stage rows that have the table's stored columns, without repartitioning them."""
        version = cls(table, uuid.uuid4().hex)
        _cleanup_callbacks[version.name] = Folder(
            table.spark, version.folder
        ).create_new()
        prepared_df.write.parquet(
            version.folder, "append", partitionBy=table.partition_columns
        )
        return version

    @cached_property
    def folder(self) -> str:
        return f"{self.table.home()}/{VERSIONS_FOLDER}/{self.name}"

    def partitions(self) -> list[tuple[Partition, str]]:
        """Return each partition in this version with its location."""
        paths = self.table.partition_folders(self.folder)
        return [(parse_partition(path), f"{self.folder}/{path}") for path in paths]

    def replace_everything(self) -> None:
        """Replace all table data: atomically if unpartitioned, otherwise partition by partition."""
        if self.table.partition_columns:
            self.replace_partitions(self.table.partitions())
        else:
            self.table.point_at(self.folder)

    def replace_partitions(self, stale_partitions: Sequence[Partition] = ()) -> None:
        """Swap in this version's partitions, then drop any ``stale_partitions`` not replaced."""
        staged_partitions = self.partitions()
        self.table.point_partitions(staged_partitions)
        replaced = {frozenset(partition.items()) for partition, _ in staged_partitions}
        self.table.drop_partitions(
            [p for p in stale_partitions if frozenset(p.items()) not in replaced]
        )

    def join_table(self) -> None:
        """Append this version to the table. If interrupted, a retry adds only the missing rows."""
        table = self.table
        if not table.partition_columns:
            Folder(table.spark, self.folder).hand_over("part-*", table.location())
        else:
            existing = {
                frozenset(partition.items()) for partition in table.partitions()
            }
            new = []
            for partition, path in self.partitions():
                if frozenset(partition.items()) in existing:
                    Folder(table.spark, path).hand_over(
                        "part-*", table.location(partition)
                    )
                else:
                    new.append((partition, path))
            table.point_partitions(new)
        table.spark.catalog.refreshTable(table.name)


def find_unused_versions(table: Table) -> list[Version]:
    """Return the versions that hold no live data and are not needed by an interrupted append."""
    used = {
        file.rpartition(f"/{VERSIONS_FOLDER}/")[2].partition("/")[0]
        for file in table.files()
    }
    used |= {table.location().rpartition("/")[2], *table.properties().values()}
    names = Folder(table.spark, f"{table.home()}/{VERSIONS_FOLDER}").find("*")
    return [Version(table, name) for name in names if name not in used]


def expire_versions(table: Table) -> list[str]:
    """Delete unused versions written by this process, and return the paths of other unused ones.

    Call this only when the table has no active writers and no readers from before the last change.
    """
    skipped_paths = []
    for version in find_unused_versions(table):
        if cleanup := _cleanup_callbacks.pop(version.name, None):
            cleanup()
        else:
            skipped_paths.append(version.folder)
    return skipped_paths
