"""Foreign key dependency graphs for the tables of each DEV schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, size

from ledgerlens.functions.sql_text import concat_text
from ledgerlens.operators.catalog import (
    DEV,
    TABLE,
    get_foreign_key_edges,
    filter_by_side,
)
from ledgerlens.operators.graphs import Graphs

_GRAPH_COLUMN_MAPPING = {
    "graph": "pair_id",
    "node": "table_name",
    "place": "sort_order",
    "component": "cycle_group",
}


class TableDependencies:
    def __init__(self, objects: DataFrame):
        self._graphs = Graphs(
            filter_by_side(objects, DEV, TABLE).select("pair_id", "object_name"),
            get_foreign_key_edges(objects),
        )

    def creation_order(self) -> DataFrame:
        """Return each table's ``depth`` and topological ``sort_order`` (parents first), excluding cyclic schemas."""
        return self._graphs.order().withColumnsRenamed(_GRAPH_COLUMN_MAPPING)

    def cycles(self) -> DataFrame:
        """Return each cyclic schema with the path of one of its cycles."""
        return self._graphs.cycles().select(
            col("graph").alias("pair_id"),
            col("nodes_on_cycles").alias("tables_on_cycles"),
            (size("path") - 1).alias("cycle_length"),
            concat_text(
                "Circular dependency detected: ", array_join("path", " -> ")
            ).alias("details"),
        )

    def deferred_references(self) -> DataFrame:
        """Return the references to defer until all tables exist to break every cycle, with their ``cycle_group``."""
        return self._graphs.closing_edges().toDF(
            "pair_id", "child_table", "parent_table", "cycle_group"
        )

    def order_after_deferring(self) -> DataFrame:
        """Return every schema's ``creation_order`` without deferred references, plus each cyclic table's ``cycle_group``."""
        graphs = self._graphs
        ordered = graphs.without(graphs.closing_edges()).order()
        return ordered.join(
            graphs.components(), ["graph", "node"], "left"
        ).withColumnsRenamed(_GRAPH_COLUMN_MAPPING)

    def impact(self) -> DataFrame:
        """Return the number of tables that depend on each table and their distance from it."""
        return self._graphs.dependents().withColumnsRenamed(_GRAPH_COLUMN_MAPPING)
