"""Build the plan that syncs each PROD schema with its DEV schema. DDL is generated but never executed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, lit, when

from ledgerlens.operators import catalog
from ledgerlens.operators.catalog import (
    COMPARED_TYPES,
    DIFFERENT,
    EXTRA,
    INDEX,
    MISSING,
    OBJECT_KEY,
    TABLE,
)
from ledgerlens.operators.dependencies import TableDependencies
from ledgerlens.operators.relational import union_all
from ledgerlens.operators.timelines import Timelines, prefix_sum
from ledgerlens.session import run_concurrently
from ledgerlens.sources.scratch import materialize

CRITICAL = "CRITICAL"

# The only row emitted for a schema pair whose tables have a circular dependency.
_CYCLE_ROW = {
    "object_type": "ERROR",
    "object_name": "!!! CIRCULAR DEPENDENCY !!!",
    "status": CRITICAL,
}

# Each object type has its own range of sort_order values. The ranges for DROP statements come last.
_SORT_BAND_SIZE = 10_000
_FIRST_DROP_BAND = 100_000


def build_sync_steps(objects: DataFrame) -> DataFrame:
    """Return schema differences with their ``sort_order`` and DDL metadata, plus an error row per cyclic pair."""
    diffs, (cycles, creation_order) = run_concurrently(
        objects.sparkSession,
        lambda: _list_differences(objects),
        lambda: _get_cycles_and_creation_order(objects),
    )
    table_order = creation_order.select(
        "pair_id",
        lit(TABLE).alias("object_type"),
        col("table_name").alias("object_name"),
        "sort_order",
    )
    sort_order = (
        when(
            col("status") == EXTRA,
            _FIRST_DROP_BAND + _SORT_BAND_SIZE * object_type_ordinal(),
        )
        .when(col("object_type") == TABLE, col("sort_order"))
        .otherwise(_SORT_BAND_SIZE * object_type_ordinal() + col("listed_before") + 1)
    )
    steps = diffs.join(cycles, "pair_id", "left_anti").join(
        table_order, OBJECT_KEY, "left"
    )
    cycle_errors = cycles.withColumns(
        {column: lit(value) for column, value in _CYCLE_ROW.items()}
    )
    return union_all([steps.withColumn("sort_order", sort_order), cycle_errors])


def build_sync_plan(steps: DataFrame) -> DataFrame:
    """Return one row per difference with its ``status``, ``details``, ``ddl`` and ``sort_order``."""
    status = col("status")
    object_type = col("object_type")
    details = when(status == DIFFERENT, catalog.drift_details()).otherwise(
        catalog.one_sided_details()
    )
    ddl = (
        when(status == EXTRA, catalog.drop_object_ddl())
        .when(status == DIFFERENT, catalog.alter_table_ddl())
        .when(object_type == TABLE, catalog.create_table_ddl())
        .when(object_type == INDEX, catalog.create_index_ddl())
        .when(status == MISSING, catalog.create_routine_ddl())
    )
    plan = steps.withColumns({"details": coalesce("details", details), "ddl": ddl})
    return plan.filter(status.isNotNull()).select(
        *OBJECT_KEY, "status", "details", "ddl", "sort_order"
    )


def object_type_ordinal() -> Column:
    return _position_in(COMPARED_TYPES, "object_type")


def _list_differences(objects: DataFrame) -> DataFrame:
    """Return differences with their DDL metadata and ``listed_before``, the count of preceding ones in the pair."""
    diffs = catalog.diff_objects(objects, *COMPARED_TYPES)
    sort_keys = [
        object_type_ordinal(),
        _position_in((MISSING, DIFFERENT, EXTRA), "status"),
        "object_name",
    ]
    listed_before = prefix_sum(col("status").isNotNull().cast("int"))
    ranked = (
        Timelines.of(diffs, ["pair_id"], sort_keys)
        .look_back(listed_before=listed_before)
        .rows
    )
    enriched = catalog.with_foreign_keys(catalog.with_indexed_table(diffs), objects)
    return materialize(
        enriched.join(ranked.select(*OBJECT_KEY, "listed_before"), OBJECT_KEY)
    )


def _get_cycles_and_creation_order(objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    dependencies = TableDependencies(objects)
    return (
        materialize(dependencies.cycles().select("pair_id", "details")),
        dependencies.creation_order(),
    )


def _position_in(values: tuple[str, ...], column: str) -> Column:
    return array_position(lit(list(values)), col(column)) - 1
