"""Test single-block and multi-block graph algorithms against a reference shortest-path search."""

from random import Random
from unittest.mock import patch

import pytest

from ledgerlens.operators import graph_blocks, graphs
from ledgerlens.operators.graph_blocks import count_dependents, survey
from ledgerlens.operators.graphs import Graphs, find_nodes_reaching
from tests.models import shortest_paths
from tests.support import bag


def generate_random_graph(rng, num_nodes, max_edges):
    nodes = [f"n{i:03d}" for i in range(num_nodes)]
    return nodes, sorted({tuple(rng.sample(nodes, 2)) for _ in range(max_edges)})


def reference_dependents(nodes, edges):
    for node in nodes:
        paths = shortest_paths([edge[::-1] for edge in edges], node)
        distances = [len(path) - 1 for target, path in paths.items() if target != node]
        yield node, distances.count(1), len(distances), max(distances, default=0)


def create_graph_dfs(spark, nodes, edges):
    nodes_df = spark.createDataFrame(
        [(1, node) for node in nodes], "graph long, node string"
    )
    return nodes_df, spark.createDataFrame(
        [(1, *edge) for edge in edges], "graph long, child string, parent string"
    )


@pytest.mark.parametrize("seed", range(30))
def test_single_block_matches_reference(seed):
    nodes, edges = generate_random_graph(
        Random(seed), 3 + 5 * seed, seed * (2 + seed % 7)
    )
    block_rows = sorted(
        [*edges, *((node, None) for node in nodes)],
        key=lambda row: (row[0], row[1] or ""),
    )
    paths = {node: shortest_paths(edges, node) for node in nodes}
    components = {
        node: min(
            (other for other in paths[node] if node in paths[other]), default=None
        )
        for node in nodes
    }
    results = list(survey(iter(block_rows)))
    assert {row[0]: row[1] for row in results} == components
    if start := min(filter(None, components.values()), default=None):
        assert {row[4]: row[0] for row in results if row[4] is not None} == dict(
            enumerate(paths[start][start][:-1])
        )
    else:
        depths = {row[0]: row[2] for row in results}
        assert depths == {
            node: max(
                (depths[parent] + 1 for child, parent in edges if child == node),
                default=0,
            )
            for node in nodes
        }

    counts = count_dependents(
        ((None, None, *row, None) for row in block_rows), strip_nodes=70
    )
    assert [(row[0], row[3], row[1], row[2]) for row in counts] == list(
        reference_dependents(nodes, edges)
    )


def test_counts_chain_dependents_without_materializing_transitive_closure(spark):
    nodes = [f"n{i}" for i in range(3000)]
    with patch.object(
        graphs, "materialize_observed", wraps=graphs.materialize_observed
    ) as materialize_spy:
        dependents_df = Graphs(
            *create_graph_dfs(spark, nodes, zip(nodes, nodes[1:]))
        ).dependents()
    assert bag(dependents_df) == bag(
        (1, node, min(i, 1), i, i) for i, node in enumerate(nodes)
    )
    assert [call.args[0].count() for call in materialize_spy.call_args_list] == [
        1,
        3000,
    ]


def test_chain_pass_count_scales_with_blocks_not_edges(spark, monkeypatch):
    monkeypatch.setattr(graphs, "BLOCK_ROWS", 200)
    nodes = [f"n{i}" for i in Random(0).sample(range(400), 400)]
    with patch.object(graphs, "walk_keys", wraps=graphs.walk_keys) as walk_keys_spy:
        dependents_df = Graphs(
            *create_graph_dfs(spark, nodes, zip(nodes, nodes[1:]))
        ).dependents()
    assert bag(dependents_df) == bag(
        (1, node, min(i, 1), i, i) for i, node in enumerate(nodes)
    )
    assert walk_keys_spy.call_count <= 5


def test_bitset_propagation_across_blocks_converges_to_shortest_distances(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "BLOCK_ROWS", 150)
    monkeypatch.setattr(graph_blocks, "STRIP_NODES", 16)
    nodes, edges = generate_random_graph(Random(0), 120, 300)
    dependents_df = Graphs(*create_graph_dfs(spark, nodes, edges)).dependents()
    assert bag(dependents_df.drop("graph")) == bag(reference_dependents(nodes, edges))


def test_reachability_propagates_to_children_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(graphs, "BLOCK_ROWS", 40)
    nodes, edges = generate_random_graph(Random(1), 80, 100)
    targets_df, edges_df = create_graph_dfs(spark, nodes[:3], edges)
    expected = [
        node for node in nodes if {node, *shortest_paths(edges, node)} & {*nodes[:3]}
    ]
    assert bag(find_nodes_reaching(edges_df, targets_df).select("node")) == bag(
        zip(expected)
    )


@pytest.mark.parametrize(
    "block_rows", [50, graphs.BLOCK_ROWS], ids=["many blocks", "one block"]
)
def test_finds_strongly_connected_components_and_feedback_edges(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(graphs, "BLOCK_ROWS", block_rows)
    nodes = [f"n{i:02d}" for i in Random(2).sample(range(70), 70)]
    cycle = nodes[:25]
    bidirectional = nodes[25:60]
    tail = nodes[60:]
    edges = [
        *zip(nodes, nodes[1:]),
        (cycle[-1], cycle[0]),
        *zip(bidirectional[1:], bidirectional),
        (tail[5], tail[3]),
    ]
    graph = Graphs(*create_graph_dfs(spark, nodes, edges))
    expected = {
        node: min(component)
        for component in (cycle, bidirectional, tail[3:6])
        for node in component
    }
    assert bag(graph.components().drop("graph")) == bag(expected.items())

    feedback_edges = {
        (edge.node, edge.parent) for edge in graph.closing_edges().collect()
    }
    assert all(expected[node] == expected[parent] for node, parent in feedback_edges)
    assert not any(
        node in shortest_paths(sorted({*edges} - feedback_edges), node)
        for node in nodes
    )
