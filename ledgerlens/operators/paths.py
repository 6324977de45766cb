"""Compute minimum-cost paths in many graphs of any size at once.

The state table holds two kinds of rows, both with a ``cost``: *links* are edges from a node to a ``parent``,
and *values* record a node's best known path to a ``target``. Each pass partitions a graph's nodes into
blocks according to its size, propagates costs within each block, and then uses a join to propagate one
hop along every link. That step removes nodes without parents (peeling) and halves every chain (pointer
jumping), so a chain of n nodes takes at most log n passes.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from heapq import heapify, heappop, heappush
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, pmod, when, xxhash64

from ledgerlens.operators.relational import union_all
from ledgerlens.operators.replay import walk_keys
from ledgerlens.sources.scratch import materialize_observed

# Including ``backwards`` in the key lets the same passes solve a graph in both directions.
NODE_KEY = ["graph", "backwards", "node"]

_SATURATED = 1 << 40


def is_value() -> Column:
    return col("parent").isNull()


def count_rows_per_graph(rows: DataFrame) -> DataFrame:
    return rows.groupBy("graph").agg(count("*").alias("size"))


def propagate(
    state: DataFrame,
    graph_sizes: DataFrame,
    rows_per_block: int,
    peel_only: bool = False,
) -> DataFrame:
    """Compute the minimum cost per node and target: the cost of a path to a seed value row plus that row's cost.

    The result also includes any remaining links. Negative link costs are allowed only with ``peel_only``.
    In that mode, a node that leads to a cycle retains a link, and its values are not valid.
    """
    while True:
        block_results = _propagate_within_blocks(
            state, graph_sizes, rows_per_block, peel_only
        )
        state, block_metrics = materialize_observed(
            block_results, links=count("parent"), crossing=count_if("is_crossing")
        )
        if not block_metrics["crossing"]:
            return state
        is_improved = is_value() & ~col("cost").eqNullSafe(col("known"))
        state, step_metrics = materialize_observed(
            _propagate_step(state),
            links=count("parent"),
            improved=count_if(is_improved),
        )
        if not step_metrics["links"] or (
            step_metrics["links"] == block_metrics["links"]
            if peel_only
            else not step_metrics["improved"]
        ):
            return state
        graph_sizes = count_rows_per_graph(state).hint("rebalance")


def _propagate_step(state: DataFrame) -> DataFrame:
    """Propagate values one hop, from parents to their children.

    A link to a parent with no links is then dropped, and a link to a parent with a single link is redirected
    to the grandparent (pointer jumping). On a cycle this doubles the cost repeatedly, so costs saturate.
    """
    links = state.filter(~is_value())
    values = state.filter(is_value())
    has_single_link = count("*") == 1
    jumps = links.groupBy(*NODE_KEY).agg(
        when(has_single_link, F.min("parent")).otherwise(col("node")).alias("parent"),
        when(has_single_link, F.min("cost")).otherwise(0).alias("cost"),
    )
    parent_state = union_all([jumps, values]).withColumnsRenamed(
        {"node": "via", "cost": "further"}
    )
    candidates = links.select(*NODE_KEY, col("parent").alias("via"), "cost").join(
        parent_state, ["graph", "backwards", "via"]
    )
    cost = when(F.abs("cost") < _SATURATED, col("cost") + col("further")).otherwise(
        col("cost")
    )
    return (
        union_all(
            [
                candidates.withColumn("cost", cost),
                values.withColumn("known", col("cost")),
            ]
        )
        .groupBy(*NODE_KEY, "parent", "target")
        .agg(F.min("cost").alias("cost"), F.min("known").alias("known"))
    )


def _propagate_within_blocks(
    state: DataFrame, graph_sizes: DataFrame, rows_per_block: int, peel_only: bool
) -> DataFrame:
    node_block, parent_block = (
        pmod(xxhash64(endpoint), ceil(col("size") / rows_per_block))
        for endpoint in ("node", "parent")
    )
    partitioned = state.join(graph_sizes, "graph").withColumns(
        {"block": node_block, "is_crossing": ~is_value() & (node_block != parent_block)}
    )
    schema = (
        "node string, parent string, target string, cost bigint, is_crossing boolean"
    )
    input_columns = ["node", "parent", "target", "cost", "is_crossing"]
    return walk_keys(
        partitioned,
        ["graph", "backwards", "block"],
        [],
        input_columns,
        partial(_propagate_block, peel_only=peel_only),
        schema,
    )


def _propagate_block(rows: Iterator[tuple], peel_only: bool) -> Iterator[tuple]:
    """Peel one block in topological order (Kahn, 1962), then relax the remaining links in cost order (Dijkstra, 1959)."""
    links = defaultdict(dict)
    best_costs = defaultdict(dict)
    children = defaultdict(list)
    remote_parents = set()
    for node, parent, target, cost, is_crossing in rows:
        if parent is None:
            best_costs[node][target] = cost
        else:
            links[node][parent] = cost
            children[parent].append(node)
            if is_crossing:
                remote_parents.add(parent)

    def relax(node: str, target: str, cost: int) -> bool:
        if is_improved := cost < best_costs[node].get(target, inf):
            best_costs[node][target] = cost
        return is_improved

    queue = [
        parent
        for parent in children
        if parent not in links and parent not in remote_parents
    ]
    for parent in queue:
        for child in children.pop(parent, ()):
            link_cost = links[child].pop(parent)
            for target, cost in best_costs[parent].items():
                relax(child, target, cost + link_cost)
            if not links[child]:
                queue.append(child)

    heap = (
        []
        if peel_only
        else [
            (cost, node, target)
            for node in children
            for target, cost in best_costs[node].items()
        ]
    )
    heapify(heap)
    while heap:
        cost, parent, target = heappop(heap)
        for child in children.get(parent, ()):
            if relax(child, target, cost + links[child][parent]):
                heappush(heap, (best_costs[child][target], child, target))

    for node in links.keys() | best_costs.keys():
        yield from (
            (node, parent, None, cost, parent in remote_parents)
            for parent, cost in links[node].items()
        )
        yield from (
            (node, None, target, cost, False)
            for target, cost in best_costs[node].items()
        )
