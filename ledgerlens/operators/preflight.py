"""Predict which CREATE statements in a schema sync would fail in PROD, using only the catalog export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    forall,
    isnotnull,
    lit,
    when,
)

from ledgerlens.functions import ddl
from ledgerlens.operators import catalog
from ledgerlens.operators.catalog import (
    COMPARED_TYPES,
    DEV,
    INDEX,
    OBJECT_KEY,
    PROD,
    ROUTINE_TYPES,
    TABLE,
    filter_by_side,
)
from ledgerlens.operators.graphs import find_nodes_reaching
from ledgerlens.operators.relational import first_per_key, skew_safe_join, union_all
from ledgerlens.session import run_concurrently
from ledgerlens.sources.scratch import materialize

_INDEX_KEY = ["pair_id", "index_table", "index_columns"]


def find_failing_creates(objects: DataFrame) -> DataFrame:
    """Return one row per new object and ``reason`` that its generated CREATE statement would fail."""
    prod_objects = objects.filter(col("side") == PROD)
    is_unusable = col("source_ddl").isNull() | col("source_ddl").contains(
        "NONEDITIONABLE"
    )
    dev_objects = filter_by_side(objects, DEV, *COMPARED_TYPES).withColumn(
        "is_unusable", is_unusable
    )
    new_objects = materialize(
        dev_objects.drop("source_ddl", "table_columns").join(
            prod_objects, OBJECT_KEY, "left_anti"
        )
    )

    foreign_keys, indexes = run_concurrently(
        objects.sparkSession,
        lambda: materialize(_check_foreign_keys(new_objects, objects)),
        lambda: materialize(_check_indexes(new_objects, prod_objects)),
    )
    routines = new_objects.filter(
        _is_type(*ROUTINE_TYPES) & col("is_unusable")
    ).withColumn("reason", lit("unusable_source"))
    dependencies = foreign_keys.filter(col("needs") != col("object_name"))
    direct_failures = foreign_keys.filter(col("reason").isNotNull()).select(
        "pair_id", "object_name"
    )
    failing = find_nodes_reaching(
        dependencies.select("pair_id", "object_name", "needs").distinct(),
        direct_failures,
    ).toDF("pair_id", "needs")
    blocked = (
        dependencies.unionByName(indexes)
        .join(failing, failing.columns)
        .withColumn("reason", lit("blocked"))
    )
    reasons = union_all(
        df.select(*OBJECT_KEY, "reason")
        for df in (foreign_keys, indexes, routines, blocked)
    )
    return reasons.filter(col("reason").isNotNull()).distinct()


def _check_foreign_keys(new_objects: DataFrame, objects: DataFrame) -> DataFrame:
    """Return each foreign key of a new table with its referenced table (``needs``) and failure ``reason``, if any.

    A new parent table is created with its primary key but none of its unique keys.
    """
    targets = catalog.get_foreign_key_targets(filter_by_side(objects, DEV, TABLE))
    parents = first_per_key(
        targets.drop("side"), ["pair_id", "target"], ["parent_table", "parent_position"]
    )
    foreign_keys = catalog.explode_constraints(
        new_objects.filter(_is_type(TABLE))
    ).filter(col("constraint.constraint_type") == "R")
    existing_keys = coalesce(
        F.filter("table_constraints", ddl.is_key)["column_names"], array()
    )
    prod_tables = filter_by_side(objects, PROD, TABLE).select(
        "pair_id", "object_name", existing_keys
    )
    # Without a shuffle between the two joins, neither could split the skewed partition of a heavily referenced table.
    resolved = skew_safe_join(foreign_keys, parents, ["pair_id", "target"]).hint(
        "rebalance"
    )
    joined = resolved.join(
        prod_tables.toDF("pair_id", "parent_table", "prod_keys"),
        ["pair_id", "parent_table"],
        "left",
    )

    referenced_columns = col("parent_key.column_names")
    has_key = when(
        col("prod_keys").isNull(), col("parent_key.constraint_type") == "P"
    ).otherwise(
        _has_no_nulls(referenced_columns)
        & array_contains("prod_keys", referenced_columns)
    )
    reason = (
        when(col("parent_table").isNull(), "unresolved_reference")
        .when(~has_key.eqNullSafe(True), "absent_parent_key")
        .alias("reason")
    )
    return joined.select(*OBJECT_KEY, col("parent_table").alias("needs"), reason)


def _check_indexes(new_objects: DataFrame, prod_objects: DataFrame) -> DataFrame:
    """Return each new index with its table (``needs``) and failure ``reason``, if any.

    A column list can be indexed only once, and a primary key creates an implicit index.
    """
    primary_keys = catalog.explode_constraints(
        new_objects.filter(_is_type(TABLE))
    ).filter(col("constraint.constraint_type") == "P")
    implicit_indexes = primary_keys.select(
        "pair_id", "object_name", "constraint.column_names"
    )
    already_indexed = (
        prod_objects.filter(_is_type(INDEX))
        .select(*_INDEX_KEY)
        .union(implicit_indexes)
        .filter(_has_no_nulls(col("index_columns")))
    )
    conflicts = already_indexed.distinct().withColumn("reason", lit("already_indexed"))
    joined = skew_safe_join(new_objects.filter(_is_type(INDEX)), conflicts, _INDEX_KEY)
    return joined.select(*OBJECT_KEY, col("index_table").alias("needs"), "reason")


def _is_type(*types: str) -> Column:
    return col("object_type").isin(*types)


def _has_no_nulls(column_names: Column) -> Column:
    """Check that an array of column names contains no nulls.

    Spark treats nulls at the same array position as equal, but an unknown column must not match any other.
    """
    return forall(column_names, isnotnull)
