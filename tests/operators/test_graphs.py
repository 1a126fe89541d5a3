import random
from collections import defaultdict
from itertools import pairwise
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import centrality, components
from tallyhouse.sources.memory import from_rows
from tests.helpers import collect_tuples, stop_at


def build_adjacency_list(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        if None not in (src, dst) and src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    return neighbours


def compute_expected_components(edges):
    neighbours = build_adjacency_list(edges)
    component_by_node = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_by_node:
                component_by_node[node] = root
                stack.extend(neighbours[node])
    return component_by_node


def shuffled(items):
    return random.Random(1).sample(items, len(items))


GRAPHS = {
    "ordered chain": list(pairwise(range(2000))),
    "shuffled chain": list(pairwise(shuffled(range(2000)))),
    "largest node as hub": [(5000, node) for node in range(2000)],
    "many small parts": list(zip(shuffled(range(900))[:500], range(0, 1000, 2))),
    "odd links": [(1, 1), (None, 2), (3, 4), (4, 3), (3, 4)],
    "no links": [],
}


@pytest.mark.parametrize("graph", GRAPHS)
def test_components_converge_across_partitions_in_few_iterations(
    spark, configure, small_shards, graph
):
    # Treat every shuffle partition as oversized to simulate data that is large for its cluster.
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        }
    )
    edges_df = from_rows(spark, GRAPHS[graph], "one bigint, other bigint")
    with stop_at(components, "_are_stars", call=12):
        actual = collect_tuples(components.connected_components(edges_df))
    assert sorted(actual) == sorted(compute_expected_components(GRAPHS[graph]).items())


def test_components_merge_when_edges_exceed_in_memory_batch_limit(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 1})
    monkeypatch.setattr(components, "BATCHES_IN_MEMORY", 1)
    edges_df = from_rows(spark, [(9, 1), (9, 2), (8, 2), (8, 0)], "one int, other int")
    with stop_at(components, "_are_stars", call=6):
        actual = dict(collect_tuples(components.connected_components(edges_df)))
    assert actual == dict.fromkeys([0, 1, 2, 8, 9], 0)


def test_string_nodes_are_ordered_by_code_point(spark):
    edges_df = from_rows(
        spark, [("𐐀", "\uffff"), ("a", "Z")], "one string, other string"
    )
    actual = dict(collect_tuples(components.connected_components(edges_df)))
    assert actual == {"𐐀": "\uffff", "\uffff": "\uffff", "a": "Z", "Z": "Z"}


def compute_expected_scores(edges, iterations):
    neighbours = build_adjacency_list(edges)
    scores = dict.fromkeys(neighbours, 1.0)
    for _ in range(iterations):
        contributions = {
            node: score / len(neighbours[node]) for node, score in scores.items()
        }
        scores = {
            n: 0.15 + 0.85 * sum(map(contributions.get, adjacent))
            for n, adjacent in neighbours.items()
        }
    return scores


def run_pagerank(spark, edges, iterations):
    scores_df = centrality.compute_pagerank(
        from_rows(spark, edges, "a int, b int"), iterations
    )
    return dict(collect_tuples(scores_df.select("node", "score")))


@pytest.mark.parametrize("iterations", [0, 5])
def test_pagerank_matches_reference_implementation(spark, iterations):
    edges = (
        GRAPHS["many small parts"]
        + GRAPHS["largest node as hub"][:300]
        + GRAPHS["odd links"]
    )
    assert run_pagerank(spark, edges, iterations) == pytest.approx(
        compute_expected_scores(edges, iterations)
    )


def test_pagerank_detects_and_resolves_node_id_collisions(spark):
    def hash_with_initial_collisions(node, salt):
        return F.col(node) % (100 if salt else 2)

    edges = [(1, 2), (2, 3), (2, 4), (4, 5)]
    with patch.object(centrality, "_id", hash_with_initial_collisions):
        assert run_pagerank(spark, edges, 2) == pytest.approx(
            compute_expected_scores(edges, 2)
        )
