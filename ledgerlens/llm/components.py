"""Distributed connected components for graphs that may not fit on a single machine."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from ledgerlens.llm.frames import materialize
from ledgerlens.llm.tasks import map_batches

# Approximate number of edges a task contracts at once.
MAX_EDGES_IN_MEMORY = 1 << 18

Edges = tuple[np.ndarray, np.ndarray]


def connected_components(
    edges: DataFrame, links_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return the ``component`` of each ``node`` in ``edges``, an edge list with two long columns.

    A component is identified by one of its nodes. In each iteration, tasks contract their edges to
    stars, every node merges into the centre of one of its stars, and only edges between different
    merged nodes remain. Centres get a new random priority each time, so every iteration is expected
    to eliminate a constant fraction of the nodes, regardless of graph topology.
    """
    edges = materialize(edges.toDF("node", "centre"))
    components = edges.select("node", col("centre").alias("component")).limit(0)
    for iteration in count():
        num_partitions = -(-edges.count() // links_in_memory)
        if not num_partitions:
            return components
        contract = partial(_contract_batches, links_in_memory=links_in_memory)
        star_edges = materialize(
            map_batches(edges.repartition(num_partitions), contract, edges.schema)
        )
        merge_target = min_by("centre", xxhash64("centre", lit(iteration))).alias(
            "merged"
        )
        merges = materialize(star_edges.groupBy("node").agg(merge_target))
        merged_edges = star_edges.join(merges, "node").join(
            merges.toDF("centre", "other"), "centre"
        )
        remaining = merged_edges.filter(col("merged") != col("other"))
        pairs = remaining.select(
            greatest("merged", "other"), least("merged", "other")
        ).toDF("node", "centre")
        edges = materialize(pairs.distinct())
        if iteration:
            relabeled = components.join(
                merges.toDF("component", "merged"), "component", "left"
            )
            components = materialize(
                relabeled.select(
                    "node", coalesce("merged", "component").alias("component")
                )
            )
        else:
            components = merges.toDF("node", "component")


def contract_to_stars(
    edge_batches: Iterable[Edges], links_in_memory: int = MAX_EDGES_IN_MEMORY
) -> Iterator[Edges]:
    """Contract a stream of edges into stars with the same connectivity. Each centre also has a self-loop."""
    buffer, num_added = [], 0
    for batch in edge_batches:
        buffer.append(batch)
        num_added += len(batch[0])
        if num_added >= 2 * links_in_memory:
            buffer = [_compute_star_edges(buffer)]
            num_added = 0
            if len(buffer[0][0]) >= links_in_memory:
                yield buffer.pop()
    if buffer:
        yield _compute_star_edges(buffer)


def _contract_batches(
    batches: Iterator[pa.RecordBatch], links_in_memory: int
) -> Iterator[Edges]:
    return contract_to_stars(
        ((batch[0].to_numpy(), batch[1].to_numpy()) for batch in batches),
        links_in_memory,
    )


def _compute_star_edges(edge_batches: list[Edges]) -> Edges:
    """Map each node to the smallest node in its component, using root hooking and path compression."""
    src_arrays, dst_arrays = zip(*edge_batches)
    nodes, endpoints = np.unique(
        np.concatenate(src_arrays + dst_arrays), return_inverse=True
    )
    src, dst = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return nodes, nodes[roots]
