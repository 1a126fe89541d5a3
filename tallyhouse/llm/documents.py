"""Helpers for joining per-document results back to the source documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_with_auto_broadcast


def document_key() -> Column:
    """Build the composite ``document`` key, which distinguishes rows with null or duplicate ids.

    The key sorts by id. Rows share a key only if both id and text match.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def select_keyed_texts(documents_df: DataFrame) -> DataFrame:
    """Select only the ``document`` key and ``text`` to avoid column name conflicts."""
    return documents_df.select(document_key(), "text")


def join_document_results(documents_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Nest each document in a ``row`` struct and left join its results (null if unmatched).

    ``results_df`` must be materialized and have at most one row per ``document`` key.
    """
    nested_df = documents_df.select(document_key(), F.struct("*").alias("row"))
    return lookup_with_auto_broadcast(nested_df, results_df, "document", "left")


def unnest_rows(nested_df: DataFrame, **result_columns: Column) -> DataFrame:
    """Expand the ``row`` struct and add ``result_columns``, replacing columns of the same name."""
    row = F.col("row")
    for name, value in result_columns.items():
        row = row.withField(name, value)
    return nested_df.select(row.alias("row")).select("row.*")
