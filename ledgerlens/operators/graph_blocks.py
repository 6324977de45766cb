"""In-memory graph algorithms that run in one task on a block: an array-backed partition of a graph's nodes and edges."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np

SURVEY_SCHEMA = "node string, component string, depth int, place bigint, step int"
REACHABILITY_SCHEMA = "node string, dependents bigint, distance int, direct bigint, strip string, bits binary"

# Maximum size of a strip: a batch of source nodes that one BFS tracks together, using one bit per node.
STRIP_NODES = 1024


@dataclass(frozen=True)
class Block:
    """A graph partition in compressed sparse row (CSR) format.

    The first ``own`` indices are the local nodes, in name order. Parents in other blocks follow and have no outgoing edges.
    """

    numbers: dict[str, int]
    own: int
    starts: np.ndarray
    parents: np.ndarray

    @classmethod
    def of(cls, sorted_links: Iterable[tuple[str, str | None]]) -> "Block":
        """Build a block from sorted (node, parent) pairs. A null parent declares the node without adding an edge."""
        links = list(sorted_links)
        node_ids = {
            name: node_id
            for node_id, name in enumerate(dict.fromkeys(node for node, _ in links))
        }
        local_count = len(node_ids)
        edges = [link for link in links if link[1] is not None]
        parents = np.array(
            [node_ids.setdefault(parent, len(node_ids)) for _, parent in edges],
            np.int64,
        )
        offsets = np.searchsorted(
            [node_ids[node] for node, _ in edges], np.arange(len(node_ids) + 1)
        )
        return cls(node_ids, local_count, offsets, parents)

    def parent_lists(self) -> list[list[int]]:
        parents = self.parents.tolist()
        return [parents[start:stop] for start, stop in pairwise(self.starts.tolist())]


def survey(links: Iterator[tuple]) -> Iterator[tuple]:
    """Detect cycles in a block, or sort it topologically if it has none. Yields ``SURVEY_SCHEMA`` rows.

    In a cyclic block, each node on a cycle gets its strongly connected ``component``, named after the first
    member, and ``step`` numbers a shortest cycle through the first such node. In an acyclic block, each node gets
    its ``depth`` (the length of its longest chain of parents) and its ``place`` (its rank by depth and name).
    """
    block = Block.of(links)
    names = list(block.numbers)
    parents = block.parent_lists()
    components = list(find_strong_components(parents))
    component_ids = {
        node: members[0]
        for members in map(sorted, components)
        if len(members) > 1
        for node in members
    }
    if component_ids:
        steps = {
            node: step
            for step, node in enumerate(
                find_shortest_cycle(parents, min(component_ids))
            )
        }
        for node in range(block.own):
            yield names[node], (
                names[component_ids[node]] if node in component_ids else None
            ), None, None, steps.get(node)
        return
    depths = [0] * len(names)
    for (node,) in components:
        depths[node] = max((depths[parent] + 1 for parent in parents[node]), default=0)
    for rank, node in enumerate(sorted(range(block.own), key=depths.__getitem__), 1):
        yield names[node], None, depths[node], rank, None


def find_strong_components(parents: list[list[int]]) -> Iterator[list[int]]:
    """Yield the strongly connected components, parents first, in one depth-first pass (Tarjan, 1972).

    A node's position on the stack serves as its discovery index.
    """
    done_marker = len(parents)
    lowlink = [None] * len(parents)
    stack = []
    dfs_frames = []

    def visit(node: int) -> None:
        lowlink[node] = len(stack)
        dfs_frames.append((node, len(stack), iter(parents[node])))
        stack.append(node)

    for root in range(len(parents)):
        if lowlink[root] is None:
            visit(root)
        while dfs_frames:
            node, stack_index, remaining_parents = dfs_frames[-1]
            if (
                unvisited := next(
                    (parent for parent in remaining_parents if lowlink[parent] is None),
                    None,
                )
            ) is not None:
                visit(unvisited)
                continue
            dfs_frames.pop()
            lowlink[node] = min(
                [stack_index, *(lowlink[parent] for parent in parents[node])]
            )
            if lowlink[node] == stack_index:
                yield (members := stack[stack_index:])
                del stack[stack_index:]
                for member in members:
                    lowlink[member] = done_marker


def find_shortest_cycle(parents: list[list[int]], start: int) -> list[int]:
    """Return a shortest cycle through ``start``, which must lie on one. With sorted parent lists, ties break by node order."""
    predecessors, queue = {start: None}, [start]
    for node in queue:
        if start in parents[node]:
            break
        unvisited = [parent for parent in parents[node] if parent not in predecessors]
        predecessors.update(dict.fromkeys(unvisited, node))
        queue += unvisited
    cycle = [node]
    while cycle[-1] != start:
        cycle.append(predecessors[cycle[-1]])
    return cycle[::-1]


def count_dependents(rows: Iterator[tuple], strip_nodes: int) -> Iterator[tuple]:
    """Yield ``REACHABILITY_SCHEMA`` rows from sorted (strip, distance, node, parent, bits) tuples.

    Rows with a null ``strip`` come first and define the block's nodes and edges. The rest are messages between
    blocks: the strip's source nodes whose ``bits`` are set reach the given node at the given distance. The output
    contains the outgoing messages and each local node's total dependents, direct dependents and maximum distance.
    """
    strips = groupby(rows, itemgetter(0))
    bfs = _MultiSourceBFS(Block.of(row[2:4] for row in next(strips)[1]), strip_nodes)
    local_strips = {
        bfs.names[first]: first for first in range(0, bfs.block.own, strip_nodes)
    }
    for strip, messages in strips:
        yield from bfs.spread(strip, local_strips.pop(strip, bfs.block.own), messages)
    for strip, first in local_strips.items():
        yield from bfs.spread(strip, first, ())
    yield from (
        (name, *totals, None, None)
        for name, totals in zip(bfs.names, bfs.totals.T.tolist())
    )


class _MultiSourceBFS:
    """Multi-source breadth-first search (Then et al., 2014) that counts reachable pairs without enumerating them."""

    def __init__(self, block: Block, strip_nodes: int):
        self.block = block
        self.names = list(block.numbers)
        self.totals = np.zeros((3, block.own), np.int64)
        self._strip_nodes = strip_nodes
        self._words = -(-strip_nodes // 64)

    def spread(
        self, strip: str, first: int, messages: Iterable[tuple]
    ) -> Iterator[tuple]:
        """Run BFS from the strip's local nodes, which start at index ``first``, merging in each message at its distance."""
        nodes = np.arange(first, min(first + self._strip_nodes, self.block.own))
        seen = np.zeros((len(self.names), self._words), np.uint64)
        seen[nodes, (nodes - first) // 64] = np.uint64(1) << (
            (nodes - first) % 64
        ).astype(np.uint64)
        bits, distance = seen[nodes], 0
        for message_distance, incoming in chain(
            groupby(messages, itemgetter(1)), [(None, ())]
        ):
            while (
                len(nodes) if message_distance is None else distance < message_distance
            ):
                distance = distance + 1 if len(nodes) else message_distance
                nodes, bits = self._advance(
                    nodes,
                    bits,
                    list(incoming) if distance == message_distance else [],
                    seen,
                )
                yield from self._record(nodes, bits, strip, distance)

    def _advance(
        self,
        nodes: np.ndarray,
        bits: np.ndarray,
        messages: list[tuple],
        seen: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance the frontier one level: propagate the bitsets to the parents and keep only the newly set bits."""
        offsets = self.block.starts[nodes]
        degrees = self.block.starts[nodes + 1] - offsets
        edge_indices = np.repeat(
            offsets + degrees - degrees.cumsum(), degrees
        ) + np.arange(degrees.sum())
        message_nodes = np.array(
            [self.block.numbers[message[2]] for message in messages], np.int64
        )
        message_bits = np.frombuffer(
            b"".join(message[4] for message in messages), np.uint64
        ).reshape(-1, self._words)
        targets = np.concatenate([self.block.parents[edge_indices], message_nodes])
        order = np.argsort(targets)
        nodes, group_starts = np.unique(targets[order], return_index=True)
        candidate_bits = np.concatenate(
            [np.repeat(bits, degrees, axis=0), message_bits]
        )[order]
        bits = np.bitwise_or.reduceat(candidate_bits, group_starts) & ~seen[nodes]
        seen[nodes] |= bits
        is_new = bits.any(axis=1)
        return nodes[is_new], bits[is_new]

    def _record(
        self, nodes: np.ndarray, bits: np.ndarray, strip: str, distance: int
    ) -> Iterator[tuple]:
        counts = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        local_count = np.searchsorted(nodes, self.block.own)
        dependents, max_distances, direct = self.totals
        dependents[nodes[:local_count]] += counts[:local_count]
        max_distances[nodes[:local_count]] = np.maximum(
            max_distances[nodes[:local_count]], distance
        )
        if distance == 1:
            direct[nodes[:local_count]] += counts[:local_count]
        for node, count, outgoing_bits in zip(
            nodes[local_count:], counts[local_count:].tolist(), bits[local_count:]
        ):
            yield self.names[
                node
            ], count, distance, None, strip, outgoing_bits.tobytes()
