"""Move old partitions of an hourly partitioned table into an archive table."""

import json
import uuid
from datetime import datetime

from pyspark.sql import functions as F

from tallyhouse.functions.times import HOUR, since_epoch
from tallyhouse.sources.memory import from_rows
from tallyhouse.tables.arrangement import reapply_layout
from tallyhouse.tables.catalog import NULL_PARTITION, Table, create_table
from tallyhouse.tables.errors import DestinationError, TableError
from tallyhouse.tables.layout import Hours
from tallyhouse.tables.reads import read_partitions
from tallyhouse.tables.versions import Version
from tallyhouse.tables.writes import append_arranged_once, finish_append

RUN_PROPERTY = "tallyhouse.retention"
HOUR_COLUMN = Hours.partition_field.name


def archive_partitions(live: Table, archive_name: str, cutoff: datetime) -> Table:
    """Move every partition that starts before the cutoff, appending its rows to the archive.

    A missing archive is created with the live table's schema and layout. Late-arriving rows for an
    archived hour are moved by the next run. Rows with a null timestamp and all other partitions are
    left in place. The next run completes an interrupted one, even if rows were inserted in between.
    """
    if not isinstance(live.layout.partitioning, Hours):
        raise TableError(f"{live.name} is not partitioned by hours")
    archive = create_table(live.spark, archive_name, live.schema, live.layout)
    if archive.home() == live.home():
        raise DestinationError(f"{live.name} cannot be its own archive")

    pending_run = json.loads(live.properties().get(RUN_PROPERTY, "null"))
    if pending_run:
        pending_archive = create_table(
            live.spark, pending_run["archive"], live.schema, live.layout
        )
        if finish_append(pending_archive, pending_run["load_id"]):
            _remove_archived_rows(live, pending_run["load_id"], pending_run["end_hour"])

    end_hour = -(-since_epoch(cutoff) // HOUR)
    hours = _list_hours_before(live, end_hour)
    if files := [(name,) for name in _list_file_names(live, hours)]:
        load_id = uuid.uuid4().hex
        from_rows(live.spark, files, "file_name string").write.parquet(
            _get_manifest_path(live, load_id)
        )
        run_state = {"archive": archive.name, "load_id": load_id, "end_hour": end_hour}
        live.set_properties({RUN_PROPERTY: json.dumps(run_state)})
        expired_df = read_partitions(live, hours).select(*live.stored_columns)
        append_arranged_once(archive, reapply_layout(expired_df, live.layout), load_id)
        _remove_archived_rows(live, load_id, end_hour)
    return archive


def _remove_archived_rows(live: Table, load_id: str, end_hour: int) -> None:
    """Remove a run's archived rows from the live table, retaining rows in files added since."""
    hours = _list_hours_before(live, end_hour)
    expired_partitions = [
        p for p in live.partitions() if _is_before(p[HOUR_COLUMN], end_hour)
    ]
    archived_files = {
        name
        for (name,) in live.spark.read.parquet(
            _get_manifest_path(live, load_id)
        ).collect()
    }
    if late_files := _list_file_names(live, hours) - archived_files:
        late_df = live.spark.table(live.name).filter(
            F.col("_metadata.file_name").isin(late_files)
        )
        retained_df = late_df.filter(live.layout.partitioning.partitions_among(hours))
        Version.write(
            live, reapply_layout(retained_df, live.layout)
        ).replace_partitions(expired_partitions)
    else:
        live.drop_partitions(expired_partitions)
    live.set_properties({RUN_PROPERTY: "null"})


def _is_before(hour: str, end_hour: int) -> bool:
    return hour != NULL_PARTITION and int(hour) < end_hour


def _list_hours_before(live: Table, end_hour: int) -> list[int]:
    hours = {partition[HOUR_COLUMN] for partition in live.partitions()}
    return [int(hour) for hour in hours if _is_before(hour, end_hour)]


def _list_file_names(live: Table, hours: list[int]) -> set[str]:
    """Return the file names in the given hourly partitions. Names are unique to each write."""
    partition_dirs = {f"{HOUR_COLUMN}={hour}" for hour in hours}
    paths = (file.split("/") for file in live.files())
    return {parts[-1] for parts in paths if not partition_dirs.isdisjoint(parts)}


def _get_manifest_path(live: Table, load_id: str) -> str:
    return f"{live.home()}/_archived/{load_id}"
