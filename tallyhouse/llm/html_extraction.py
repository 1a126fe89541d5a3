"""Extract the main text of web pages by detecting and removing each site's template.

Every element subtree is hashed, Spark counts the pages per host that contain each hash, and
recurring subtrees are removed. Frequency alone cannot detect boilerplate that varies between pages,
such as ads and reader comments, or any boilerplate on a single-page host. Elements whose markup
identifies them as boilerplate are therefore also removed, and text is extracted only from the
article container.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.documents import unnest_rows
from tallyhouse.llm.html_article import extract_article_text
from tallyhouse.llm.html_tree import Page
from tallyhouse.operators.joins import lookup_with_auto_broadcast, semi_join
from tallyhouse.workspace import Workspace

HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
PAGES_PER_BATCH = 256


@dataclass(frozen=True)
class TemplateThresholds:
    """Frequency thresholds for treating a subtree as part of its host's template.

    A subtree must occur on at least ``least_pages`` pages and on a minimum fraction of the host's
    pages. Sites rotate containers and link lists, so these only need to reach ``box_share``, or
    ``box_pages`` regardless of host size. Paragraph-like content must reach ``prose_share``, since
    articles occasionally repeat a sentence. Pages with identical main text are counted once.
    """

    least_pages: int = 3
    box_share: float = 0.01
    prose_share: float = 0.8
    box_pages: int = 10


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Add a ``text`` column with the article blocks of the full ``html``, in order, joined by LF.

    Character references are decoded and whitespace within each block is collapsed. Null or empty
    HTML produces an empty string. No template is applied if ``url`` is null or has no host.
    Duplicate rows get identical text, and pages can be any length. An existing ``text`` column is
    overwritten and all other columns are preserved. Empty input produces empty output.
    """
    host = F.nullif(F.lower(F.regexp_extract("url", HOST_PATTERN, 1)), F.lit("")).alias(
        "host"
    )
    page_key = F.struct(host, F.xxhash64("html").alias("html_hash")).alias("page")
    keyed_pages = pages.select(host, page_key, F.struct("*").alias("row"))
    templates, rare_subtrees = find_templates(
        keyed_pages.select("page.*", "row.html"), thresholds
    )

    @F.arrow_udf("string")
    def extract_text(
        html_docs: pa.Array,
        rare_hashes: pa.Array,
        recurring_hashes: pa.Array,
        site_wide_hashes: pa.Array,
    ) -> pa.Array:
        texts = (
            extract_article_text(
                Page(html.as_py() or ""),
                _as_set(rare) | _as_set(recurring),
                _as_set(site_wide),
            )
            for html, rare, recurring, site_wide in zip(
                html_docs, rare_hashes, recurring_hashes, site_wide_hashes
            )
        )
        return pa.array(texts, pa.string(), size=len(html_docs))

    keyed_pages = lookup_with_auto_broadcast(keyed_pages, templates, "host", "left")
    keyed_pages = lookup_with_auto_broadcast(keyed_pages, rare_subtrees, "page", "left")
    return unnest_rows(
        keyed_pages, text=extract_text("row.html", "rare", "recurring", "site_wide")
    )


def find_templates(
    pages: DataFrame, thresholds: TemplateThresholds
) -> tuple[DataFrame, DataFrame]:
    """Detect template subtrees in pages with ``host``, ``html_hash`` and ``html`` columns.

    Returns two DataFrames. The first is keyed by ``host`` and lists the ``recurring`` subtree
    hashes found on at least ``box_share`` of its pages, along with their ``site_wide`` subset.
    Each list is bounded by ``1 / box_share`` times the host's average subtree count per page.
    The second lists the ``rare`` hashes, which only reach ``box_pages``. These have no such bound
    per host, so they are keyed by ``page`` instead.
    """

    def hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PAGES_PER_BATCH):
                hosts, html_hashes, html_docs = batch[
                    start : start + PAGES_PER_BATCH
                ].columns
                content_hashes, subtree_hashes = zip(
                    *(_hashes(Page(html.as_py())) for html in html_docs)
                )
                hash_arrays = [
                    pa.array(content_hashes),
                    pa.array(subtree_hashes, pa.list_(pa.int64())),
                ]
                column_names = ["host", "html_hash", "content", "subtrees"]
                yield pa.record_batch([hosts, html_hashes, *hash_arrays], column_names)

    spark = pages.sparkSession
    with Workspace(spark, "subtrees") as scratch:
        schema = "host string, html_hash bigint, content bigint, subtrees array<bigint>"
        hashed_pages = scratch.materialize(
            pages.dropna().mapInArrow(hash_subtrees, schema)
        )
        distinct_pages = scratch.materialize(
            hashed_pages.groupBy("host", "content").agg(
                F.min("subtrees").alias("subtrees")
            )
        )
        page_counts = scratch.materialize(
            distinct_pages.groupBy("host").agg(F.count("*").alias("n_pages"))
        )
        subtree_counts = scratch.materialize(
            distinct_pages.select("host", F.explode("subtrees").alias("subtree"))
            .groupBy("host", "subtree")
            .count()
            .filter(F.col("count") >= thresholds.least_pages)
        )
        page_fraction = F.col("count") / F.col("n_pages")
        site_wide = F.when(page_fraction >= thresholds.prose_share, F.col("subtree"))
        subtree_counts, output_workspace = lookup_with_auto_broadcast(
            subtree_counts, page_counts, "host"
        ), Workspace(spark, "templates")
        templates = output_workspace.materialize(
            subtree_counts.filter(page_fraction >= thresholds.box_share)
            .groupBy("host")
            .agg(F.collect_list("subtree"), F.collect_list(site_wide))
            .toDF("host", "recurring", "site_wide")
        )
        is_rare = (page_fraction < thresholds.box_share) & (
            F.col("count") >= thresholds.box_pages
        )
        rare_subtrees = scratch.materialize(
            subtree_counts.filter(is_rare).select("host", "subtree")
        )
        page_subtrees = hashed_pages.select(
            "host", "html_hash", F.explode("subtrees").alias("subtree")
        )
        return templates, output_workspace.materialize(
            semi_join(page_subtrees, rare_subtrees)
            .groupBy(F.struct("host", "html_hash").alias("page"))
            .agg(F.collect_set("subtree").alias("rare"))
        )


def _hashes(page: Page) -> tuple[int, list[int]]:
    content_hash = xxh3_64_intdigest(extract_article_text(page).encode()) >> 1
    return content_hash, sorted({element.subtree for element in page.elements})


def _as_set(hashes: pa.ListScalar) -> set[int]:
    return set(hashes.values.to_numpy().tolist()) if hashes.is_valid else set()
