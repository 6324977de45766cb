"""Topological ordering, cycle detection and dependent counts for many dependency graphs at once.

Each graph's nodes are partitioned into blocks according to its size, and one pass finds the strongly
connected components within each block. That pass is sufficient for a single-block graph. For a
multi-block graph, the components are contracted, edges that cannot lie on a cycle are pruned, and the
rest is repartitioned until it fits in one block. Edges must be distinct and contain no self-loops.
"""

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    get,
    lit,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerlens.operators import graph_blocks
from ledgerlens.operators.paths import (
    NODE_KEY,
    is_value,
    propagate,
    count_rows_per_graph,
)
from ledgerlens.operators.relational import skew_safe_join, union_all
from ledgerlens.operators.replay import walk_keys
from ledgerlens.operators.timelines import Timelines, prefix_sum, number_rows
from ledgerlens.sources.scratch import materialize, materialize_observed

# Approximate number of node and edge rows that a task processes at once.
BLOCK_ROWS = 100_000

_EDGE_COLUMNS = ["graph", "node", "parent"]
_BLOCK_KEY = ["graph", "blocks", "block"]
_MEMBER_COLUMNS = ["graph", "node", "component"]


class Graphs:
    """A collection of dependency graphs, built from (graph, name) ``nodes`` and (graph, child, parent) ``edges``."""

    def __init__(self, nodes: DataFrame, edges: DataFrame):
        self._rows, self._any_spans = _assign_blocks(
            materialize(
                union_all([nodes.toDF("graph", "node"), edges.toDF(*_EDGE_COLUMNS)])
            )
        )

    def order(self) -> DataFrame:
        """Return the topological order of each acyclic graph.

        ``depth`` is the length of a node's longest chain of parents. ``place`` ranks by depth and name, so parents come first.
        """
        block_results = self._survey
        single_block = block_results.filter(
            ~_spans_blocks() & col("depth").isNotNull()
        ).select("graph", "node", "depth", "place")
        if not self._any_spans:
            return single_block
        peeled = _peel(self._spanning_edges).filter(~col("backwards"))
        depths = peeled.filter(is_value()).select(
            "graph", "node", (-col("cost")).try_cast("int").alias("depth")
        )
        acyclic = (
            block_results.filter(_spans_blocks())
            .select("graph", "node")
            .join(peeled.filter(~is_value()), "graph", "left_anti")
        )
        with_depths = materialize(
            acyclic.join(depths, ["graph", "node"], "left").fillna({"depth": 0})
        )
        return single_block.unionByName(
            number_rows(with_depths, ["graph"], ["depth", "node"])
        )

    def cycles(self) -> DataFrame:
        """For each cyclic graph, return the number of nodes on cycles and a shortest cycle ``path`` through the first of them."""
        members = self._survey.filter(~_spans_blocks() & col("component").isNotNull())
        if self._any_spans:
            members = union_all(
                [
                    members,
                    _with_cycle_steps(self._spanning_edges, self._spanning_members),
                ]
            )
        steps = sort_array(
            collect_list(when(col("step").isNotNull(), struct("step", "node")))
        )
        paths = members.groupBy("graph").agg(
            count("*").alias("nodes_on_cycles"), steps["node"].alias("path")
        )
        return paths.withColumn("path", array_append("path", get("path", 0)))

    def components(self) -> DataFrame:
        """Return each ``node`` on a cycle with its strongly connected ``component``, named after its first member."""
        members = _members(self._survey.filter(~_spans_blocks()))
        return (
            members.unionByName(self._spanning_members) if self._any_spans else members
        )

    def closing_edges(self) -> DataFrame:
        """Return a feedback arc set: the edges within a ``component`` whose parent's name sorts after the child's.

        Each lies on a cycle, and removing them all breaks every cycle. The set may not be the smallest, as finding that is NP-hard.
        """
        members = self.components()
        ascending_edges = self._rows.filter(col("node") < col("parent"))
        parent_members = members.withColumnRenamed("node", "parent")
        return (
            ascending_edges.join(members, ["graph", "node"])
            .join(parent_members, parent_members.columns)
            .select(*_EDGE_COLUMNS, "component")
        )

    def without(self, edges: DataFrame) -> "Graphs":
        nodes = self._rows.filter(col("parent").isNull()).select("graph", "node")
        return Graphs(
            nodes,
            self._rows.select(*_EDGE_COLUMNS)
            .dropna()
            .join(edges, _EDGE_COLUMNS, "left_anti"),
        )

    def dependents(self) -> DataFrame:
        """Return each node's direct and total dependent counts, and the distance to its farthest dependent."""
        counts, _ = _search_blocks(self._rows.filter(~_spans_blocks()))
        if self._any_spans:
            counts = counts.unionByName(
                _search_across_blocks(self._spanning_rows.drop("block"))
            )
        aliases = {
            "direct": "direct_dependents",
            "dependents": "all_dependents",
            "distance": "max_distance",
        }
        return counts.select(
            "graph",
            "node",
            *(col(column).alias(alias) for column, alias in aliases.items()),
        )

    @cached_property
    def _survey(self) -> DataFrame:
        return _survey_blocks(self._rows)

    @cached_property
    def _spanning_rows(self) -> DataFrame:
        return materialize(self._rows.filter(_spans_blocks()))

    @cached_property
    def _spanning_members(self) -> DataFrame:
        return _find_components_across_blocks(self._spanning_edges, self._survey)

    @property
    def _spanning_edges(self) -> DataFrame:
        return self._spanning_rows.select(*_EDGE_COLUMNS).dropna()


def find_nodes_reaching(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the (graph, node) pairs that are in ``targets`` or reach a target through any number of parent edges."""
    seeds = _build_seeds(targets.toDF("graph", "node"), "node")
    return _propagate_min_costs(
        materialize(
            union_all([_build_links(edges.toDF(*_EDGE_COLUMNS), cost=0), seeds])
        )
    ).select("graph", "node")


def _assign_blocks(df: DataFrame) -> tuple[DataFrame, bool]:
    """Add each graph's number of ``blocks`` and each node's hashed ``block``. Also return whether any graph has several."""
    block_counts = count_rows_per_graph(df).select(
        "graph", ceil(col("size") / BLOCK_ROWS).alias("blocks")
    )
    block_counts, metrics = materialize_observed(
        block_counts, spanning=count_if(_spans_blocks())
    )
    return (
        df.join(block_counts, "graph").withColumn(
            "block", pmod(xxhash64("node"), "blocks")
        ),
        metrics["spanning"] > 0,
    )


def _spans_blocks() -> Column:
    return col("blocks") > 1


def _survey_blocks(partitioned: DataFrame) -> DataFrame:
    return materialize(
        walk_keys(
            partitioned,
            _BLOCK_KEY,
            _EDGE_COLUMNS[1:],
            _EDGE_COLUMNS[1:],
            graph_blocks.survey,
            graph_blocks.SURVEY_SCHEMA,
        )
    )


def _search_blocks(
    partitioned: DataFrame, *messages: DataFrame
) -> tuple[DataFrame, dict]:
    """Run BFS per block. Return the counts and outgoing messages, plus the messages' total source count and distance."""
    message_column_types = {"strip": "string", "distance": "int", "bits": "binary"}
    rows = union_all(
        [
            partitioned.withColumns(
                {
                    name: lit(None).cast(dtype)
                    for name, dtype in message_column_types.items()
                }
            ),
            *messages,
        ]
    )
    search = partial(
        graph_blocks.count_dependents, strip_nodes=graph_blocks.STRIP_NODES
    )
    sort_columns = ["strip", "distance", "node", "parent"]
    source_count = when(_is_message(), col("dependents"))
    results = walk_keys(
        rows,
        _BLOCK_KEY,
        sort_columns,
        [*sort_columns, "bits"],
        search,
        graph_blocks.REACHABILITY_SCHEMA,
    )
    return materialize_observed(
        results, nodes=F.sum(source_count), ways=F.sum(source_count * col("distance"))
    )


def _search_across_blocks(df: DataFrame) -> DataFrame:
    """Exchange bitset messages between blocks until no message adds a source node or shortens a distance."""
    assignments = _partition_by_locality(df)
    partitioned = materialize(df.join(assignments, ["graph", "node"]))
    (results, metrics), previous_metrics = _search_blocks(partitioned), None
    while metrics != previous_metrics:
        messages = (
            results.filter(_is_message())
            .drop("block")
            .join(assignments, ["graph", "node"])
        )
        previous_metrics = metrics
        results, metrics = _search_blocks(partitioned, messages)
    return results.filter(~_is_message())


def _partition_by_locality(df: DataFrame) -> DataFrame:
    """Range-partition nodes into blocks that keep chains together, since each block boundary crossed costs a pass.

    Nodes are sorted by the minimum hash they reach, then by their distance from it. The two are packed
    into the high and low halves of a single cost.
    """
    priority = shiftleft(shiftrightunsigned(xxhash64("node"), 34), 32)
    min_costs = _propagate_min_costs(
        _build_links(df.dropna(), cost=1),
        _build_seeds(df, "node").withColumn("cost", priority),
    )
    sizes = materialize(
        df.groupBy("graph", "node").count().join(min_costs, ["graph", "node"])
    )
    farthest_first = Timelines.of(
        sizes, ["graph"], [shiftright("cost", 32), -col("cost"), "node"]
    )
    with_offsets = farthest_first.look_back(earlier=prefix_sum(col("count"))).rows
    return materialize(
        with_offsets.select(
            "graph", "node", floor(col("earlier") / BLOCK_ROWS).alias("block")
        )
    )


def _is_message() -> Column:
    return col("strip").isNotNull()


def _members(block_results: DataFrame) -> DataFrame:
    return block_results.select(*_MEMBER_COLUMNS).dropna()


def _find_components_across_blocks(
    edges: DataFrame, block_results: DataFrame
) -> DataFrame:
    """Return the component members of multi-block graphs. A contracted component is named after its first member."""
    members = _members(block_results.filter(_spans_blocks()))
    has_multi_block_graphs = True
    while has_multi_block_graphs:
        resolved, edges = _split_by_labels(
            _find_edges_between_cycles(
                _contract_components(edges, block_results.filter(_spans_blocks()))
            )
        )
        partitioned, has_multi_block_graphs = _assign_blocks(edges)
        block_results = _survey_blocks(partitioned)
        members = _merged(members, resolved.unionByName(_members(block_results)))
    return members


def _merged(members: DataFrame, new_members: DataFrame) -> DataFrame:
    """Merge in ``new_members`` from the contracted graph, moving all members of a contracted node to its new component."""
    remapped = members.join(
        new_members.toDF("graph", "component", "merged"), ["graph", "component"], "left"
    )
    return materialize(
        new_members.union(
            remapped.select("graph", "node", coalesce("merged", "component"))
        ).distinct()
    )


def _contract_components(edges: DataFrame, block_results: DataFrame) -> DataFrame:
    for endpoint in ("node", "parent"):
        mapping = block_results.select(
            "graph", "node", coalesce("component", "node")
        ).toDF("graph", endpoint, "merged")
        edges = (
            edges.join(mapping, ["graph", endpoint])
            .withColumn(endpoint, col("merged"))
            .drop("merged")
        )
    return materialize(edges.filter(col("node") != col("parent")).distinct())


def _find_edges_between_cycles(edges: DataFrame) -> DataFrame:
    """Return the edges that are reachable from a cycle and also lead to one."""
    peeled = _peel(edges)
    for endpoint, backwards in (("parent", False), ("node", True)):
        remaining_links = peeled.filter(~is_value() & (col("backwards") == backwards))
        edges = edges.join(
            remaining_links.select("graph", col("node").alias(endpoint)),
            ["graph", endpoint],
            "left_semi",
        )
    return materialize(edges)


def _split_by_labels(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the members of components resolved by label propagation, and the edges that may lie in other components.

    This makes progress even when no single block contains a cycle. Each node is labelled with the minimum
    hash it reaches and the minimum hash that reaches it. Nodes that share one value for both labels are
    strongly connected. An edge whose endpoints have different labels cannot lie on a cycle.
    """
    links = union_all(
        [_build_links(edges, cost=0), _build_links(edges, cost=0, backwards=True)]
    )
    hashes = links.select(
        *NODE_KEY, lit("").alias("target"), xxhash64("node").alias("cost")
    )
    min_hashes = (
        F.min(when(col("backwards") == backwards, col("cost")))
        for backwards in (False, True)
    )
    labels = (
        _propagate_min_costs(links, hashes)
        .groupBy("graph", "node")
        .agg(*min_hashes)
        .toDF("graph", "node", "ahead", "behind")
    )
    parent_labels = labels.withColumnRenamed("node", "parent")
    same_label_edges = materialize(
        edges.join(labels, ["graph", "node"]).join(parent_labels, parent_labels.columns)
    )
    is_resolved = col("ahead") == col("behind")
    resolved = (
        same_label_edges.filter(is_resolved).select("graph", "node", "ahead").distinct()
    )
    names = resolved.groupBy("graph", "ahead").agg(F.min("node").alias("component"))
    return skew_safe_join(resolved, names, ["graph", "ahead"]).select(
        *_MEMBER_COLUMNS
    ), same_label_edges.filter(~is_resolved).select(*_EDGE_COLUMNS)


def _with_cycle_steps(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Add each member's ``step`` on a shortest cycle through the graph's first member, breaking ties by parent name."""
    starts = materialize(members.groupBy("graph").agg(F.min("node").alias("start")))
    edges = materialize(edges.join(members, ["graph", "node"]).join(starts, "graph"))
    seeds = _build_seeds(starts, "start")
    distances = _propagate_min_costs(
        _build_links(edges.filter(col("node") != col("start")), cost=1), seeds
    )
    next_steps = materialize(
        edges.join(
            distances.select("graph", col("node").alias("parent"), "cost"),
            ["graph", "parent"],
        )
        .groupBy("graph", "node", "start")
        .agg(F.min(struct("cost", "parent"))["parent"].alias("parent"))
        .filter(col("parent") != col("start"))
    )
    visited = _propagate_min_costs(
        _build_links(next_steps, cost=1, backwards=True),
        seeds.withColumn("backwards", lit(True)),
    )
    steps = visited.select("graph", "node", col("cost").cast("int").alias("step"))
    return members.join(steps, ["graph", "node"], "left")


def _peel(edges: DataFrame) -> DataFrame:
    """Repeatedly remove source and sink nodes. With a cost of -1 per edge, the minimum-cost path is the longest."""
    state = [
        _build_links(edges, cost=-1),
        _build_links(edges, cost=0, backwards=True),
        _build_seeds(edges, "parent"),
    ]
    return propagate(
        union_all(state),
        count_rows_per_graph(edges).hint("rebalance"),
        BLOCK_ROWS,
        peel_only=True,
    )


def _propagate_min_costs(links: DataFrame, *seeds: DataFrame) -> DataFrame:
    return propagate(
        union_all([links, *seeds]),
        count_rows_per_graph(links).hint("rebalance"),
        BLOCK_ROWS,
    ).filter(is_value())


def _build_links(edges: DataFrame, cost: int, backwards: bool = False) -> DataFrame:
    endpoints = ("parent", "node") if backwards else ("node", "parent")
    return edges.select(
        "graph", lit(backwards), *endpoints, lit(cost).cast("bigint")
    ).toDF(*NODE_KEY, "parent", "cost")


def _build_seeds(df: DataFrame, node: str) -> DataFrame:
    seeds = df.select("graph", lit(False), node, lit(""), lit(0).cast("bigint"))
    return seeds.toDF(*NODE_KEY, "target", "cost").distinct()
