"""PageRank on an undirected graph, as in Mihalcea and Tarau, "TextRank" (2004)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import ShardedRows
from tallyhouse.workspace import Workspace

# Checkpointing the scores limits the plan size and the recomputation after an executor is lost.
ITERATIONS_PER_CHECKPOINT = 2


def compute_pagerank(
    df: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each connected ``node`` with its ``degree`` and PageRank ``score``; scores average 1.

    ``df`` is an edge list with two columns of the same type. Edges are undirected and deduplicated;
    self-loops and edges with a null endpoint are ignored. In each iteration every node distributes
    its score equally among its neighbours.
    """
    workspace = Workspace(df.sparkSession, "centrality")
    src, dst = (df[name] for name in df.columns)
    edges_df = workspace.materialize(
        df.filter(src != dst)
        .select(
            F.least(src, dst).alias("node"), F.greatest(src, dst).alias("neighbour")
        )
        .distinct()
    )
    symmetric_df = edges_df.union(edges_df.select("neighbour", "node"))
    degree = F.count("*").alias("degree")
    nodes_df = workspace.materialize(symmetric_df.groupBy("node").agg(degree))

    # Iterate on 64-bit ids, which are much cheaper to join and shuffle than the node values.
    salt = next(salt for salt in count() if _has_unique_ids(nodes_df, salt))
    nodes_df = nodes_df.withColumn("id", _id("node", salt))
    edge_ids_df = symmetric_df.select(
        _id("node", salt).alias("id"), _id("neighbour", salt).alias("to")
    )
    sharded_edges = ShardedRows.of(edge_ids_df, "id").stored(workspace)
    scores_df = nodes_df.select("id", "degree", F.lit(1.0).alias("score"))
    checkpoint = None
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
            prev_checkpoint = checkpoint
            checkpoint = Workspace(df.sparkSession, "scores")
            scores_df = checkpoint.materialize(scores_df)
            if prev_checkpoint:
                prev_checkpoint.discard()
        contributions_df = scores_df.select(
            "id", (F.col("score") / F.col("degree")).alias("share")
        )
        # Contributions are not skewed, so a shuffle hash join avoids sorting edges each iteration.
        scores_df = (
            sharded_edges.join(contributions_df.hint("shuffle_hash"))
            .groupBy(F.col("to").alias("id"))
            .agg(degree, (1 - damping + damping * F.sum("share")).alias("score"))
        )
    return nodes_df.join(scores_df.drop("degree"), "id").select(
        "node", "degree", "score"
    )


def _id(node: str, salt: int) -> Column:
    return F.xxhash64(F.lit(salt), node)


def _has_unique_ids(nodes_df: DataFrame, salt: int) -> bool:
    return (
        nodes_df.groupBy(_id("node", salt)).count().filter(F.col("count") > 1).isEmpty()
    )
