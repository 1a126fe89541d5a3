"""Word counts updated incrementally from batch or streaming input."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_with_auto_broadcast
from tallyhouse.operators.keyed import deduplicate_by_key
from tallyhouse.operators.words import count_words
from tallyhouse.tables.catalog import Table, create_table
from tallyhouse.tables.changelog import Changelog, step_name
from tallyhouse.tables.layout import BY_LOAD, LOAD_ID
from tallyhouse.tables.writes import store_load
from tallyhouse.workspace import Workspace


def create_word_counts_table(spark: SparkSession, name: str) -> Changelog:
    """Open the changelog of counts ``n`` per lowercased ``word``, creating it if missing."""
    return Changelog.create(spark, name, "word string, n bigint", ["word"])


@dataclass(frozen=True)
class WordCountStore:
    """Persisted word counts, with a ``NAME_files`` ledger of processed files.

    Each batch first records its new files under the next step number, then commits the counts for
    that step. Ledger entries are ignored until their step is committed, making the update atomic.
    """

    counts: Changelog
    ledger: Table

    @classmethod
    def create(cls, spark: SparkSession, name: str) -> "WordCountStore":
        """Open the store, creating its tables if they are missing."""
        ledger = create_table(spark, f"{name}_files", "file_id bigint", BY_LOAD)
        return cls(create_word_counts_table(spark, name), ledger)

    def start_from(self, lines: DataFrame) -> None:
        """Initialise the store from a corpus. No-op if counts have already been committed."""
        if self.counts.next_step() == 0:
            self._commit(0, count_words(lines, lower=True), self.ledger.rows().limit(0))

    def add_files(self, files: DataFrame) -> None:
        """Add the word counts from the ``content`` of each unprocessed ``file_id``.

        Processed files are identified by ID alone. Only words in the new files get changelog rows.
        """
        step = self.counts.next_step()
        processed_ids = self.counted_files()
        with Workspace(self.ledger.spark, "delivery") as workspace:
            new_ids = (
                files.select("file_id")
                .distinct()
                .join(processed_ids, "file_id", "left_anti")
            )
            new_ids = workspace.materialize(new_ids)
            if new_ids.isEmpty():
                self.counts.publish()
                return
            new_files = deduplicate_by_key(
                lookup_with_auto_broadcast(files, new_ids, "file_id"), "file_id"
            )
            batch_counts = workspace.materialize(
                count_words(new_files, "content", lower=True)
            )
            combined_counts = self.counts.current(batch_counts).unionByName(
                batch_counts
            )
            self._commit(
                step,
                combined_counts.groupBy("word").agg(F.sum("n").alias("n")),
                new_ids,
            )

    def counted_files(self) -> DataFrame:
        """Return the ``file_id`` of every file included in the committed counts."""
        is_committed = F.col(LOAD_ID) < step_name(self.counts.next_step())
        return self.ledger.scan().filter(is_committed).select("file_id")

    def _commit(self, step: int, counts: DataFrame, file_ids: DataFrame) -> None:
        store_load(self.ledger, file_ids, step_name(step))
        self.counts.record_changes(step, counts)
