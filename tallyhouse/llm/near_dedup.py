"""Near-duplicate document clustering using an inverted index on MinHash signatures.

Two shingle sets match at each signature coordinate with a probability equal to their Jaccard
similarity. Each distinct set is therefore indexed by its (coordinate, value) pairs, and candidate
pairs with enough collisions are verified against their full shingle sets.

* Prefix filtering: sets with enough collisions must share one of their rarest postings, so only
  those posting lists are merged. Boilerplate common to many documents rarely ends up in a prefix.
* Skip merging: long posting lists are never scanned, only probed for candidates from short ones.
* Blocking: sets are shuffled in bounded-size blocks rather than as pairs, and each task emits only
  the edges needed to connect them. Two blocks are compared only if they share a posting list and
  are not yet known to be connected, so cost is roughly linear in the size of a duplicate cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyhouse.llm.batches import lengths_to_offsets, concat_ranges, iter_text_chunks
from tallyhouse.llm.documents import select_keyed_texts, join_document_results
from tallyhouse.llm.shingles import CHUNK_BYTES, Shingles
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import look_up, lookup_with_auto_broadcast
from tallyhouse.workspace import Workspace

SHINGLES_PER_BLOCK = 400_000
# Per-set overhead of the signature and prefix when sizing blocks, measured in shingles.
OVERHEAD_SHINGLES = 250


@dataclass(frozen=True)
class SimilarityConfig:
    """Match texts whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    ASCII letters are lowercased first. There are no false positives. A pair exactly at the
    threshold is missed with probability ``miss_rate``, and more similar pairs far less often.
    """

    threshold: float = 0.75
    width: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and self.width > 0 and self.least_collisions > 0
        ):
            raise ValueError(
                "The threshold must be from 0 to 1, with enough coordinates to see it"
            )

    @cached_property
    def least_collisions(self) -> int:
        """Minimum collisions for a candidate pair, keeping false negatives within ``miss_rate``."""
        n, p = self.coordinates, self.threshold
        probabilities = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(tail <= self.miss_rate for tail in accumulate(probabilities))

    def sets_of(self, texts: pa.Array) -> Shingles:
        return Shingles.of(pc.ascii_lower(texts), self.width).as_sets()

    def are_linked(
        self, shingle_sets: Shingles, one: int, others: np.ndarray
    ) -> np.ndarray:
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        intersection_sizes = shingle_sets.overlaps(others, shingle_sets[one])
        union_sizes = (
            shingle_sets.sizes[others] + len(shingle_sets[one]) - intersection_sizes
        )
        return (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it
    equals the row's id. Texts are compared in full, regardless of length. Null or blank texts have
    no shingles and match nothing. Duplicate rows and ids are preserved. Rows with null ids are
    matched normally, and ``component_id`` is null only if every id in the component is null. Other
    columns are ignored, and empty input returns no rows.
    """
    component_id = F.coalesce("keeper.doc_id", "document.doc_id")
    return _find_representatives(documents, similarity).select(
        "document.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("document.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate cluster, unchanged.

    Ties are broken by text hash, then arbitrarily among duplicate rows. Rows without words belong
    to no cluster and are always kept.
    """
    dedup_decisions = Workspace(documents.sparkSession, "verdicts").materialize(
        _find_representatives(documents, similarity)
        .filter(F.col("keeper").isNotNull())
        .groupBy("document", (F.col("document") == F.col("keeper")).alias("keep_one"))
        .count()
        .filter("NOT keep_one OR count > 1")
        .drop("count")
    )
    rows = join_document_results(documents, dedup_decisions)
    deduplicated = rows.filter("keep_one IS NULL")
    if not dedup_decisions.filter("keep_one").isEmpty():
        deduplicated = deduplicated.unionByName(
            rows.filter("keep_one").dropDuplicates(["document"])
        )
    return deduplicated.select("row.*")


def _find_representatives(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles`` and representative ``keeper``, if any."""
    spark = documents.sparkSession
    texts = select_keyed_texts(documents)
    with Workspace(spark, "minhash") as workspace:
        signatures = workspace.materialize(_compute_signatures(texts, similarity))
        rank = F.struct(F.isnull("document.doc_id").alias("has_no_id"), "document")
        distinct_sets = workspace.materialize(
            signatures.filter("n_shingles > 0")
            .groupBy("set_hash")
            .agg(
                F.min("node").alias("node"),
                F.min(rank).alias("rank"),
                F.count("*").alias("n"),
            )
        )
        duplicate_sets = distinct_sets.filter("n > 1").select(
            "set_hash", F.col("node").alias("first")
        )
        unique_nodes = lookup_with_auto_broadcast(
            signatures.filter("n_shingles > 0"), duplicate_sets, "set_hash", "left"
        )
        unique_nodes = unique_nodes.filter("first IS NULL OR first = node")

        candidates = _find_candidates(unique_nodes, texts, similarity, workspace)
        components = _cluster_candidates(candidates, similarity, workspace)
        clustered = workspace.materialize(
            lookup_with_auto_broadcast(distinct_sets, components, "node", "left")
            .filter("n > 1 OR component IS NOT NULL")
            .select(
                "set_hash", "rank", F.coalesce("component", "node").alias("component")
            )
        )
        representatives = clustered.groupBy("component").agg(
            F.min("rank")["document"].alias("keeper")
        )
        set_representatives = lookup_with_auto_broadcast(
            clustered, representatives, "component"
        )
        rows = signatures.select("set_hash", "document", "n_shingles")
        result = lookup_with_auto_broadcast(
            rows, set_representatives.select("set_hash", "keeper"), "set_hash", "left"
        )
        return Workspace(spark, "groups").materialize(result.drop("set_hash"))


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, set hash and signature, and assign a unique ``node`` id."""

    def compute_minhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_text_chunks(batches, CHUNK_BYTES):
            shingle_sets = similarity.sets_of(chunk)
            signatures = shingle_sets.signatures(similarity.coordinates).view(np.int64)
            offsets = np.arange(len(chunk) + 1) * similarity.coordinates
            columns = {
                "document": rows["document"],
                "n_shingles": shingle_sets.sizes,
                "set_hash": [
                    xxh3_128_digest(shingle_sets[i].tobytes())
                    for i in range(len(chunk))
                ],
                "signature": pa.ListArray.from_arrays(offsets, signatures.ravel()),
            }
            yield pa.record_batch(columns)

    key_type = texts.schema["document"].dataType.simpleString()
    schema = f"document {key_type}, n_shingles bigint, set_hash binary, signature array<bigint>"
    return texts.mapInArrow(compute_minhash, schema).withColumn(
        "node", F.monotonically_increasing_id()
    )


def _find_candidates(
    unique_nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return sets that share a prefix posting, with their ``prefix``, ``home``, signature and text.

    ``home`` is the set's pivot: of all sets in its posting lists, the one with the highest total
    posting frequency.
    """
    postings = unique_nodes.select("node", F.posexplode("signature")).select(
        "node", F.xxhash64("pos", "col").alias("posting")
    )
    shared_postings = postings.groupBy("posting").count().filter("count > 1")
    # Postings unique to one set are the rarest, so they implicitly fill the start of its prefix.
    prefix_size = F.count("*") - similarity.least_collisions + 1
    postings_by_frequency = F.sort_array(F.collect_list(F.struct("count", "posting")))[
        "posting"
    ]
    prefixes = workspace.materialize(
        look_up(postings, shared_postings, "posting")
        .groupBy("node")
        .agg(
            F.sum("count").alias("weight"),
            F.slice(
                postings_by_frequency, 1, F.greatest(prefix_size, F.lit(0)).cast("int")
            ).alias("prefix"),
        )
        .select("node", "weight", F.explode("prefix").alias("posting"))
    )
    pivots = (
        prefixes.groupBy("posting")
        .agg(F.max(F.struct("weight", "node")).alias("leader"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    pivot_assignments = workspace.materialize(
        lookup_with_auto_broadcast(prefixes, pivots, "posting")
        .groupBy("node")
        .agg(
            F.max("leader")["node"].alias("home"),
            F.collect_list("posting").alias("prefix"),
        )
    )
    candidates = unique_nodes.select("node", "document", "n_shingles", "signature")
    candidates = workspace.materialize(
        lookup_with_auto_broadcast(candidates, pivot_assignments, "node")
    )
    candidate_texts = lookup_with_auto_broadcast(
        texts, candidates.select("document"), "document"
    )
    return workspace.materialize(
        candidates.join(candidate_texts.dropDuplicates(["document"]), "document").drop(
            "document"
        )
    )


def _cluster_candidates(
    candidates: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a match.

    The first pass compares sets within blocks grouped by pivot (``home``), adding the pivot to each
    block. This finds nearly all matches. The second pass handles posting lists that still span
    multiple components and blocks.
    """
    blocked = _assign_blocks(candidates.withColumn("group", F.col("home")))
    tile_assignments = (
        blocked.select("node", "block")
        .union(blocked.select("home", "block"))
        .distinct()
    )
    tile_assignments = tile_assignments.select(
        "node", F.col("block").alias("tile"), F.lit(0).alias("side")
    )
    singletons = candidates.withColumn("component", F.col("node"))
    components = connected_components(
        workspace.materialize(
            _find_component_edges(singletons, tile_assignments, similarity)
        )
    )

    postings = lookup_with_auto_broadcast(blocked, components, "node", "left").select(
        "node",
        "home",
        "n_shingles",
        "block",
        F.coalesce("component", "node").alias("component"),
        F.explode("prefix").alias("posting"),
    )
    is_unresolved = F.expr(
        "min(component) != max(component) AND min(block) != max(block)"
    )
    unresolved_postings = (
        postings.groupBy("posting")
        .agg(is_unresolved.alias("is_open"))
        .filter("is_open")
    )
    unresolved_nodes = workspace.materialize(
        lookup_with_auto_broadcast(
            postings, unresolved_postings.select("posting"), "posting"
        )
        .groupBy("node", "home", "n_shingles", "component")
        .agg(F.collect_list("posting").alias("prefix"))
    )
    if unresolved_nodes.isEmpty():
        return components
    unresolved_candidates = unresolved_nodes.join(
        candidates.select("node", "signature", "text"), "node"
    )
    cross_block_edges = _find_component_edges(
        unresolved_candidates,
        _assign_cross_block_tiles(unresolved_nodes, workspace),
        similarity,
    )
    return connected_components(
        components.union(workspace.materialize(cross_block_edges))
    )


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """Split each ``group`` into blocks by total shingle count and add each set's ``block`` id."""
    size_in_blocks = F.sum(F.col("n_shingles") + OVERHEAD_SHINGLES) / SHINGLES_PER_BLOCK
    large_groups = (
        candidates.groupBy("group")
        .agg(F.ceil(size_in_blocks).alias("blocks"))
        .filter("blocks > 1")
    )
    salt = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1)))
    with_block_counts = lookup_with_auto_broadcast(
        candidates, large_groups, "group", "left"
    )
    return with_block_counts.withColumn("block", F.xxhash64("group", salt)).drop(
        "blocks"
    )


def _assign_cross_block_tiles(
    unresolved_nodes: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return ``node``, ``tile`` and ``side``, with one tile per block pair sharing a posting list.

    Each pivot's largest component gets dedicated blocks, which need not be compared with each
    other. A tile receives only the sets in posting lists shared by both of its blocks.
    """
    component_sizes = unresolved_nodes.groupBy("home", "component").count()
    largest_components = component_sizes.groupBy("home").agg(
        F.max(F.struct("count", "component")).alias("largest")
    )
    core_component = F.when(
        F.col("component") == F.col("largest.component"), F.col("component")
    )
    grouped = lookup_with_auto_broadcast(
        unresolved_nodes, largest_components, "home"
    ).select(
        "node",
        "n_shingles",
        "prefix",
        core_component.alias("core"),
        F.xxhash64("home", core_component).alias("group"),
    )
    blocked = workspace.materialize(_assign_blocks(grouped))
    block_postings = blocked.select(
        F.explode("prefix").alias("posting"), "block", "core"
    ).distinct()
    tiles = (
        block_postings.join(
            block_postings.toDF("posting", "other", "other_core"), "posting"
        )
        .filter("block <= other AND (core != other_core) IS NOT FALSE")
        .groupBy("block", "other")
        .agg(
            F.xxhash64("block", "other").alias("tile"),
            F.collect_list("posting").alias("shared"),
        )
    )
    sides = F.posexplode(F.array_distinct(F.array("block", "other"))).alias(
        "side", "block"
    )
    tile_sides = tiles.select("tile", "shared", sides)
    tile_assignments = blocked.join(tile_sides, "block").filter(
        F.arrays_overlap("prefix", "shared")
    )
    return tile_assignments.select("node", "tile", "side")


def _find_component_edges(
    candidates: DataFrame, tile_assignments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges from each component to the smallest component it connects to within a tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        old_labels = tile["component"].to_numpy()
        new_labels = _merge_components(tile, similarity)
        edges = np.unique(
            np.array([old_labels, new_labels])[:, old_labels != new_labels], axis=1
        )
        return pa.table({"node": edges[0], "other": edges[1]})

    tile_rows = candidates.select(
        "node", "component", "prefix", "signature", "text"
    ).join(tile_assignments, "node")
    return tile_rows.groupBy("tile").applyInArrow(
        find_tile_edges, "node bigint, other bigint"
    )


def _merge_components(tile: pa.Table, similarity: SimilarityConfig) -> np.ndarray:
    """Return each row's component after merging verified matches.

    In a two-sided tile, only rows on opposite sides are compared.
    """
    shingle_sets = similarity.sets_of(tile["text"].combine_chunks())
    signatures = pc.list_flatten(tile["signature"]).to_numpy().reshape(len(tile), -1)
    components = tile["component"].to_numpy().copy()
    sides = tile["side"].to_numpy()
    has_two_sides = sides.any()
    for row, candidates in enumerate(
        _merge_prefix_lists(tile["prefix"].combine_chunks())
    ):
        should_compare = (sides[candidates] != sides[row]) == has_two_sides
        candidates = candidates[
            should_compare & (components[candidates] != components[row])
        ]
        collisions = np.count_nonzero(signatures[candidates] == signatures[row], axis=1)
        n_retained = np.count_nonzero(collisions >= similarity.least_collisions)
        pending = candidates[np.argsort(-collisions)[:n_retained]]
        batch_size = 1
        # Verify the likeliest candidates first: one match lets us skip the rest of its component.
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 8 * batch_size
            matched_components = components[
                [row, *batch[similarity.are_linked(shingle_sets, row, batch)]]
            ]
            components[np.isin(components, matched_components)] = (
                matched_components.min()
            )
            pending = pending[components[pending] != components[row]]
    return components


def _merge_prefix_lists(prefixes: pa.ListArray) -> Iterator[np.ndarray]:
    """For each row, yield the indices of earlier rows that share a prefix posting with it."""
    postings = prefixes.flatten().to_numpy()
    offsets = lengths_to_offsets(prefixes.value_lengths().to_numpy())
    order = np.argsort(postings, kind="stable")
    posting_lists = np.repeat(np.arange(len(prefixes)), np.diff(offsets))[order]
    list_starts = np.searchsorted(postings[order], postings)
    entry_positions = np.argsort(order)
    for start, stop in zip(offsets, offsets[1:]):
        earlier_rows = posting_lists[
            concat_ranges(list_starts[start:stop], entry_positions[start:stop])
        ]
        yield np.flatnonzero(np.bincount(earlier_rows))
