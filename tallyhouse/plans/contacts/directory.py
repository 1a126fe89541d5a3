"""A directory of email addresses and phone numbers, grouped by name.

``emails`` has columns ``name`` and ``email``; ``phones`` has ``name`` and ``phone``. Names are
matched exactly, null names form one group, and every input row produces one contact.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.text import escape_line_ends, shown
from tallyhouse.operators.gathering import (
    cogroup_as_text,
    group_by_key_paginated,
    key_by,
)
from tallyhouse.operators.joins import semi_join
from tallyhouse.operators.unions import union_with_label
from tallyhouse.sources.text_files import write_lines
from tallyhouse.streaming.sinks import MicroBatch, StreamConfig, write_to_changelog
from tallyhouse.tables.arrangement import to_stored_rows
from tallyhouse.tables.catalog import Table, create_table
from tallyhouse.tables.changelog import Changelog
from tallyhouse.tables.layout import Buckets, Layout
from tallyhouse.tables.reads import collect_partition_values, read_partitions
from tallyhouse.tables.writes import store_load
from tallyhouse.workspace import Workspace

EMAIL, PHONE = KINDS = ("email", "phone")
ITEM_SEPARATOR = ", "
ITEM_SCHEMA = "kind string, name string, contact string, copies bigint"
ENTRY_SCHEMA = "name string, n_emails bigint, n_phones bigint, line string"


def union_contacts(emails: DataFrame, phones: DataFrame) -> DataFrame:
    """Union emails and phones into one DataFrame of ``kind``, ``name`` and ``contact``."""
    contacts_by_kind = {
        kind: df.select("name", F.col(kind).alias("contact"))
        for kind, df in zip(KINDS, (emails, phones))
    }
    return union_with_label(contacts_by_kind, "kind")


def build_directory(contacts: DataFrame) -> DataFrame:
    """Build one entry per name: contact counts and a line like ``name : ['e1', 'e2'] - ['p1']``.

    If a ``copies`` column is present, each contact is included that many times.
    """
    keyed = contacts.withColumnsRenamed({"name": "key", "contact": "value"})
    contacts_by_kind = {kind: keyed.filter(F.col("kind") == kind) for kind in KINDS}
    return _format_entries(
        cogroup_as_text(contacts_by_kind, _quote_contact, ITEM_SEPARATOR)
    )


def build_directory_pages(contacts: DataFrame, page_size: int = 100) -> DataFrame:
    """Build the directory with at most ``page_size`` contacts per line, for any group size."""
    pages = group_by_key_paginated(
        key_by(contacts, "name", "kind", "contact"), page_size
    )
    for kind in KINDS:
        page_contacts = _filter_contacts_by_kind(F.col("values"), kind)
        text = F.array_join(F.transform(page_contacts, _quote_contact), ITEM_SEPARATOR)
        pages = pages.withColumns(
            {f"n_{kind}": F.size(page_contacts).cast("long"), kind: text}
        )
    return _format_entries(pages, "page_no")


def export_directory(directory: DataFrame, output_dir: str) -> None:
    """Write one text line per entry, escaping line breaks in names and contacts."""
    write_lines(directory, output_dir, escape_line_ends("line"))


@dataclass(frozen=True)
class StoredDirectory:
    """The current directory entry for each name, and the ``NAME_items`` table it is built from."""

    entries: Changelog
    items: Table

    @classmethod
    def create(
        cls, spark: SparkSession, name: str, buckets: int = 16
    ) -> "StoredDirectory":
        """Open both tables, creating them if they do not exist.

        Contacts are stored with counts, bucketed and sorted by name. A batch reads only the buckets
        for its own names, so in a large directory ``buckets`` should exceed the names per batch.
        """
        layout = Layout(Buckets("name", buckets), cluster_by=["name"], by_load=True)
        return cls(
            Changelog.create(spark, name, ENTRY_SCHEMA, ["name"]),
            create_table(spark, f"{name}_items", ITEM_SCHEMA, layout),
        )

    def start(
        self, contact_stream: DataFrame, stream_config: StreamConfig
    ) -> StreamingQuery:
        """Start a query that stores each micro-batch and rebuilds only the affected entries."""

        def process_batch(batch: MicroBatch, workspace: Workspace) -> DataFrame:
            contact_counts = batch.rows.groupBy("kind", "name", "contact").agg(
                F.count("*").alias("copies")
            )
            contact_counts = workspace.materialize(contact_counts)
            store_load(self.items, contact_counts, batch.load_id)
            return build_directory(self.items_named_like(contact_counts))

        return write_to_changelog(
            contact_stream, self.entries, stream_config, process_batch
        )

    def items_named_like(self, contacts: DataFrame) -> DataFrame:
        """Return all stored contacts for the names in ``contacts``, reading only their buckets."""
        buckets = collect_partition_values(
            self.items, to_stored_rows(self.items, contacts)
        )
        return semi_join(read_partitions(self.items, buckets), contacts.select("name"))


def _quote_contact(contact: Column) -> Column:
    return shown(contact, "'")


def _filter_contacts_by_kind(contacts: Column, kind: str) -> Column:
    return F.filter(contacts, lambda item: item["kind"] == kind)["contact"]


def _format_entries(grouped: DataFrame, *passthrough_cols: str) -> DataFrame:
    line = F.concat(
        shown(F.col("key")), F.lit(" : ["), EMAIL, F.lit("] - ["), PHONE, F.lit("]")
    )
    entries = grouped.select("key", *passthrough_cols, f"n_{EMAIL}", f"n_{PHONE}", line)
    return entries.toDF("name", *passthrough_cols, "n_emails", "n_phones", "line")
