"""Write rows to a table. Every write matches columns by name and follows the table's layout.

``ingested_at`` applies to tables partitioned by ingestion hour. It is a timestamp column or a
timezone-aware datetime, and defaults to the current time, evaluated once per write.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import deduplicate_by_key
from tallyhouse.parallelism import estimate_size_bytes
from tallyhouse.tables.arrangement import IngestionTime, apply_layout, to_stored_rows
from tallyhouse.tables.catalog import Table, create_table
from tallyhouse.tables.errors import TableError
from tallyhouse.tables.layout import LOAD_ID, DEFAULT_LAYOUT, Layout
from tallyhouse.tables.reads import read_partitions
from tallyhouse.tables.versions import Version

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
ROW_OVERHEAD_BYTES = 24
APPEND_PROPERTY = "tallyhouse.append"
FINISHED = "finished"


def append_rows(
    table: Table,
    rows: DataFrame,
    *,
    columns: Sequence[str] | None = None,
    ingested_at: IngestionTime = None,
) -> None:
    """Append rows. If ``columns`` is given, only those are populated and the others are null."""
    df = to_stored_rows(table, rows, columns=columns, ingested_at=ingested_at)
    append_prepared(table, _apply_layout_if_needed(table, df, ingested_at))


def append_once(
    table: Table, rows: DataFrame, load_id: str, *, ingested_at: IngestionTime = None
) -> None:
    """Append rows to a table of any layout, unless ``load_id`` was already appended.

    The rows are staged and recorded in a table property before any are committed. A failed staging
    write therefore changes nothing, and a retry completes an interrupted commit.
    """
    if not finish_append(table, load_id):
        df = to_stored_rows(table, rows, ingested_at=ingested_at, load_id=load_id)
        append_arranged_once(
            table, _apply_layout_if_needed(table, df, ingested_at), load_id
        )


def append_new_rows(
    table: Table, rows: DataFrame, id_column: str, *, ingested_at: IngestionTime = None
) -> None:
    """Deduplicate rows by ID and append those not yet in the table, making the call idempotent.

    IDs must not be null, and rows that share an ID must be exact duplicates. Only the table's ID
    column is read, and the scan is pruned to where the incoming IDs can occur.
    """
    incoming_df = to_stored_rows(table, rows, ingested_at=ingested_at)
    # Deduplication leaves rows sorted by ID, so a sort-merge join only shuffles the existing IDs.
    existing_ids_df = _read_existing_ids(table, incoming_df, id_column).hint("merge")
    new_df = deduplicate_by_key(incoming_df, id_column).join(
        existing_ids_df, id_column, "left_anti"
    )
    append_prepared(
        table,
        _apply_layout_if_needed(
            table, new_df.select(*table.stored_columns), ingested_at
        ),
    )


def store_load(
    table: Table, rows: DataFrame, load_id: str, *, ingested_at: IngestionTime = None
) -> None:
    """Write rows under ``load_id``, replacing any previous rows of the same load.

    The previous rows remain readable until the new ones are fully written.
    """
    if not table.layout.by_load:
        raise TableError(f"{table.name} does not keep its loads apart")
    df = to_stored_rows(table, rows, ingested_at=ingested_at, load_id=load_id)
    version = Version.write(table, _apply_layout_if_needed(table, df, ingested_at))
    version.replace_partitions(table.partitions({LOAD_ID: load_id}))


def replace_partitions(
    table: Table, rows: DataFrame, *, ingested_at: IngestionTime = None
) -> None:
    """Overwrite only the partitions present in the input (dynamic partition overwrite)."""
    if not table.layout.partitioning or table.layout.by_load:
        raise TableError(
            f"The partitions of {table.name} do not follow from the rows alone"
        )
    df = to_stored_rows(table, rows, ingested_at=ingested_at)
    Version.write(
        table, _apply_layout_if_needed(table, df, ingested_at)
    ).replace_partitions()


def overwrite_rows(
    table: Table, rows: DataFrame, *, ingested_at: IngestionTime = None
) -> None:
    """Overwrite the entire table. If the write fails, the table is left unchanged."""
    df = to_stored_rows(table, rows, ingested_at=ingested_at)
    Version.write(
        table, _apply_layout_if_needed(table, df, ingested_at)
    ).replace_everything()


def save_as_table(rows: DataFrame, name: str, layout: Layout = DEFAULT_LAYOUT) -> Table:
    """Save a query result as a table, overwriting any previous result with the same columns."""
    table = create_table(rows.sparkSession, name, rows.schema, layout)
    overwrite_rows(table, rows)
    return table


def append_prepared(table: Table, prepared_df: DataFrame) -> None:
    """Append rows that have the table's stored columns, in order, without repartitioning them."""
    prepared_df.write.insertInto(table.name)
    if prepared_df.sparkSession is not table.spark:
        # A streaming query writes through its own session, leaving ours with a stale file listing.
        table.spark.catalog.refreshTable(table.name)


def append_arranged_once(table: Table, prepared_df: DataFrame, load_id: str) -> None:
    """Like ``append_prepared``, under a new load ID that ``finish_append`` can use to resume it."""
    table.set_properties(
        {_get_append_property_key(load_id): Version.write(table, prepared_df).name}
    )
    finish_append(table, load_id)


def finish_append(table: Table, load_id: str) -> bool:
    """Commit the append for ``load_id`` if fully staged, and return whether it is now committed."""
    append_state = table.properties().get(_get_append_property_key(load_id))
    if append_state not in (None, FINISHED):
        Version(table, append_state).join_table()
        table.set_properties({_get_append_property_key(load_id): FINISHED})
    return append_state is not None


def _get_append_property_key(load_id: str) -> str:
    return f"{APPEND_PROPERTY}.{hashlib.sha256(load_id.encode()).hexdigest()}"


def _apply_layout_if_needed(
    table: Table, df: DataFrame, ingested_at: IngestionTime
) -> DataFrame:
    layout = table.layout
    is_single_hour = layout.stamps_ingestion_time and not isinstance(
        ingested_at, Column
    )
    return df if is_single_hour and not layout.cluster_by else apply_layout(df, layout)


def _read_existing_ids(
    table: Table, incoming_df: DataFrame, id_column: str
) -> DataFrame:
    """Return existing IDs, including at least all those that also occur in the incoming rows."""
    partitioning = table.layout.partitioning
    # Duplicates match on every declared column, so they map to the same partition.
    can_prune = partitioning and not table.layout.stamps_ingestion_time
    null_id_count, id_bytes, id_range, partitions = incoming_df.agg(
        F.count_if(F.isnull(id_column)),
        F.zeroifnull(
            F.sum(F.octet_length(F.col(id_column).cast("string")) + ROW_OVERHEAD_BYTES)
        ),
        F.array(F.min(id_column), F.max(id_column)),
        # Wrap the value in a struct so that collect_set keeps the null partition.
        (
            F.collect_set(F.struct(partitioning.partition_field.name))
            if can_prune
            else F.lit(None)
        ),
    ).first()
    if null_id_count:
        raise TableError(f"{null_id_count} rows have no {id_column}")
    existing_df = (
        read_partitions(table, [p for (p,) in partitions])
        if can_prune
        else table.scan()
    )
    existing_ids_df = existing_df.select(id_column).filter(
        F.col(id_column).between(*id_range)
    )
    if id_bytes > min(MAX_BROADCAST_BYTES, estimate_size_bytes(existing_ids_df)):
        return existing_ids_df
    # The batch was measured to be small, so broadcast its IDs to avoid shuffling the existing ones.
    return existing_ids_df.join(
        F.broadcast(incoming_df.select(id_column)), id_column, "left_semi"
    )
