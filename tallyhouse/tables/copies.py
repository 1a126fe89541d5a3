"""Copy and move tables along with their layout."""

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, get_args

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.unions import union_all
from tallyhouse.schemas import get_column_types
from tallyhouse.tables.arrangement import apply_layout, reapply_layout, to_stored_rows
from tallyhouse.tables.catalog import Table, create_table_like, find_table
from tallyhouse.tables.errors import (
    DestinationError,
    SchemaMismatchError,
    TableError,
    TableNotFoundError,
)
from tallyhouse.tables.layout import ZONE_TIME
from tallyhouse.tables.versions import Version
from tallyhouse.tables.writes import (
    append_prepared,
    append_arranged_once,
    finish_append,
)

WriteMode = Literal["empty", "append", "overwrite"]
MOVE_PROPERTY = "tallyhouse.move"
JOB_FAILURES = (PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class CopyReport:
    """The result of a copy or move: whether rows were ``copied``, and the ``error``, if any."""

    copied: bool
    error: Exception | None = None

    @property
    def succeeded(self) -> bool:
        return self.error is None

    def raise_on_failure(self) -> None:
        """Raise the error, if there is one."""
        if self.error:
            raise self.error


def copy_tables(
    spark: SparkSession,
    sources: str | Sequence[str],
    destination: str,
    *,
    mode: WriteMode = "empty",
    missing_ok: bool = True,
) -> CopyReport:
    """Copy all rows from one or more source tables to a destination, creating it if needed.

    A new destination inherits the source layout. An existing one keeps its own, which can be used
    to compact a stream's many small loads. Ingestion times are preserved.

    If any source is missing, nothing is copied; this counts as success unless ``missing_ok`` is
    False. Write failures are returned in the report. Invalid requests raise: mismatched source
    schemas or layouts, a destination that is also a source, or, in the default mode, a non-empty
    destination.
    """
    if mode not in get_args(WriteMode):
        raise ValueError(f"The mode must be one of {get_args(WriteMode)}")
    source_tables, missing_names = _find_sources(spark, sources)
    if missing_names:
        return _report_missing_sources(missing_names, missing_ok)
    target = _prepare_destination(source_tables, destination)
    if mode == "empty":
        _require_empty(target)
    try:
        if mode == "overwrite":
            Version.write(
                target, _read_in_target_layout(source_tables, target)
            ).replace_everything()
        else:
            append_prepared(target, _read_in_target_layout(source_tables, target))
    except JOB_FAILURES as error:
        return CopyReport(False, error)
    return CopyReport(True)


def move_tables(
    spark: SparkSession,
    sources: str | Sequence[str],
    destination: str,
    *,
    overwrite: bool = False,
    missing_ok: bool = True,
) -> CopyReport:
    """Copy tables like ``copy_tables``, then drop the sources if unchanged since the copy began.

    Progress is stored in a destination table property, so repeating the call resumes a move
    interrupted at any point and is a no-op once the move is complete. Without ``overwrite``,
    destination rows are never replaced: a destination that gained rows before the copy completed
    is rejected.
    """
    source_tables, missing_names = _find_sources(spark, sources)
    names = sorted([*(source.name for source in source_tables), *missing_names])
    target = find_table(spark, destination)
    progress = (
        json.loads(target.properties().get(MOVE_PROPERTY, "{}")) if target else {}
    )
    if progress.get("sources") != names:
        progress = {}
    try:
        is_copied = progress and (
            progress.get("is_copied") or finish_append(target, progress["load_id"])
        )
        if missing_names and not is_copied:
            return _report_missing_sources(missing_names, missing_ok)
        if not is_copied:
            target = _prepare_destination(source_tables, destination)
            progress = _copy_for_move(source_tables, target, overwrite)
        fingerprints = progress["fingerprints"]
        changed_names = [
            source.name
            for source in source_tables
            if _compute_fingerprint(source) != fingerprints[source.name]
        ]
    except JOB_FAILURES as error:
        return CopyReport(False, error)
    if changed_names:
        _record_move_progress(target)
        return CopyReport(
            True,
            TableError(f"{changed_names} changed after the copy began and are kept"),
        )
    for source in source_tables:
        source.drop()
    _record_move_progress(target)
    return CopyReport(True)


def _copy_for_move(sources: list[Table], target: Table, overwrite: bool) -> dict:
    """Run the copy phase of a move and return its progress metadata."""
    if not overwrite:
        _require_empty(target)
    progress = {
        "sources": sorted(source.name for source in sources),
        "fingerprints": {
            source.name: _compute_fingerprint(source) for source in sources
        },
        "load_id": uuid.uuid4().hex,
    }
    _record_move_progress(target, **progress)
    if overwrite:
        Version.write(
            target, _read_in_target_layout(sources, target)
        ).replace_everything()
        _record_move_progress(target, **progress, is_copied=True)
    else:
        append_arranged_once(
            target, _read_in_target_layout(sources, target), progress["load_id"]
        )
    return progress


def _find_sources(
    spark: SparkSession, names: str | Sequence[str]
) -> tuple[list[Table], list[str]]:
    names = [names] if isinstance(names, str) else list(names)
    if not names:
        raise ValueError("There must be at least one source table")
    tables = [find_table(spark, name) for name in names]
    return list(filter(None, tables)), [
        name for name, table in zip(names, tables) if not table
    ]


def _report_missing_sources(missing_names: list[str], missing_ok: bool) -> CopyReport:
    error = (
        None
        if missing_ok
        else TableNotFoundError(f"There are no tables {missing_names}")
    )
    return CopyReport(False, error)


def _prepare_destination(sources: list[Table], name: str) -> Table:
    template = sources[0]
    for other in sources[1:]:
        if (
            get_column_types(other.schema) != get_column_types(template.schema)
            or other.layout != template.layout
        ):
            raise SchemaMismatchError(
                f"{template.name} and {other.name} differ in schema or layout"
            )
    target = create_table_like(template, name)
    # Compare locations, since different identifiers can refer to the same table.
    if target.location() in {source.location() for source in sources}:
        raise DestinationError(f"{name} is one of the sources")
    if get_column_types(template.schema) != get_column_types(target.schema):
        raise SchemaMismatchError(f"{template.name} and {name} differ in their columns")
    if template.layout.stamps_ingestion_time != target.layout.stamps_ingestion_time:
        raise SchemaMismatchError(
            f"Only one of {template.name} and {name} keeps ingestion times"
        )
    return target


def _require_empty(target: Table) -> None:
    if not target.scan().isEmpty():
        raise DestinationError(f"{target.name} already holds rows")


def _read_in_target_layout(sources: list[Table], target: Table) -> DataFrame:
    source_df = union_all(source.spark.table(source.name) for source in sources)
    if target.layout == sources[0].layout:
        return reapply_layout(source_df, target.layout)
    return apply_layout(
        to_stored_rows(target, source_df, ingested_at=F.col(ZONE_TIME)), target.layout
    )


def _compute_fingerprint(table: Table) -> str:
    """Hash the table's data file paths to detect changes. Every write uses new file names."""
    return hashlib.sha256("\n".join(sorted(table.files())).encode()).hexdigest()


def _record_move_progress(target: Table, **progress: object) -> None:
    target.set_properties({MOVE_PROPERTY: json.dumps(progress)})
