"""Connected components by alternating star contraction.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Edges point from a
``child`` to a smaller ``parent`` and are rewired, without ever growing in number, until each
component is one star around its smallest node. A path of n edges takes about log n iterations.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import look_up
from tallyhouse.operators.skew import BusyKeys
from tallyhouse.workspace import Workspace

# Arrow batches buffered per task: a million edges at Spark's default batch size.
BATCHES_IN_MEMORY = 100


def connected_components(df: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its ``component``, labelled by its smallest node.

    ``df`` is an edge list with two columns of the same type. Edges are undirected and deduplicated;
    self-loops and edges with a null endpoint are ignored.
    """
    spark = df.sparkSession
    src, dst = (df[name] for name in df.columns)
    edges_df = df.filter(src != dst).select(
        F.greatest(src, dst).alias("child"), F.least(src, dst).alias("parent")
    )
    workspace = Workspace(spark, "components")
    edges_df = workspace.materialize(
        _small_star(edges_df, BusyKeys.of(edges_df, "child"))
    )
    while not _are_stars(edges_df):
        prev_workspace = workspace
        workspace = Workspace(spark, "components")
        hot_children = BusyKeys.of(edges_df, "child")
        edges_df = workspace.materialize(
            _small_star(_large_star(edges_df), hot_children)
        )
        prev_workspace.discard()
    members_df = edges_df.toDF("node", "component")
    roots_df = members_df.select(
        F.col("component").alias("node"), "component"
    ).distinct()
    return members_df.unionByName(roots_df)


def _are_stars(edges_df: DataFrame) -> bool:
    """Return whether every child appears in exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "node")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return nodes_df.filter((F.col("is_child") == 1) & (F.col("n") > 1)).isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Run the large-star step: point each child at its parent's smallest parent, if any."""
    min_parents_df = (
        edges_df.groupBy("child").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return look_up(edges_df, min_parents_df, "parent", "left").select(
        "child", F.coalesce("grandparent", "parent").alias("parent")
    )


def _small_star(edges_df: DataFrame, hot_children: BusyKeys) -> DataFrame:
    """Run the small-star step: group edges by child and link their endpoints to the smallest.

    A hot child key is sharded and reduced to one edge per shard, so it is not hot next iteration.
    """
    partitioned_df = hot_children.deal_out(edges_df).repartition(
        *hot_children.sharded_key
    )
    sorted_df = partitioned_df.select(*edges_df.columns).sortWithinPartitions("child")
    return sorted_df.mapInArrow(_contract_batches, edges_df.schema)


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract sorted edges into stars in chunks, carrying each chunk's last child to the next."""
    carryover = []
    while chunk := list(islice(batches, BATCHES_IN_MEMORY)):
        stars = _contract_edges(pa.Table.from_batches(carryover + chunk))
        carryover = [stars[-1:]]
        yield stars[:-1]
    yield from carryover


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    """Contract edges into stars with the same connectivity, sorted by child."""
    nodes = (
        pa.chunked_array(edges["child"].chunks + edges["parent"].chunks).unique().sort()
    )
    children, parents = (
        pc.index_in(column, nodes).to_numpy() for column in edges.columns
    )
    roots = np.arange(len(nodes))
    while (roots[children] != roots[parents]).any():
        endpoint_roots = roots[children], roots[parents]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(leaves), nodes.take(roots[leaves])], schema=edges.schema
    )
