"""Detect definition drift in objects present on both sides of a schema pair. All comparisons are null-safe."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    bool_or,
    coalesce,
    col,
    exists,
    explode,
    lit,
    size,
    struct,
    when,
)

from ledgerlens.functions.ddl import strip_schema_qualifier
from ledgerlens.operators.catalog import (
    DEV,
    INDEX,
    OBJECT_KEY,
    PROD,
    TABLE,
    explode_constraints,
    get_foreign_key_targets,
    pair_objects,
)
from ledgerlens.operators.relational import first_per_key, skew_safe_join

_SIDES = ("dev", "prod")


def find_definition_drift(objects: DataFrame) -> DataFrame:
    """Return one row per shared object and ``aspect`` in which its DEV and PROD definitions differ."""
    is_table, is_index = (
        col("object_type") == object_type for object_type in (TABLE, INDEX)
    )
    dev_names, prod_names = (
        _list(f"{side}.table_columns.column_name") for side in _SIDES
    )
    dev_index, prod_index = (
        struct(
            f"{side}.index_table", f"{side}.uniqueness", _list(f"{side}.index_columns")
        )
        for side in _SIDES
    )
    dev_source, prod_source = (
        strip_schema_qualifier(col(side)["source_ddl"], col(side)["schema_owner"])
        for side in _SIDES
    )
    drift_checks = {
        "extra_columns": is_table & (size(array_except(prod_names, dev_names)) > 0),
        "precision": is_table & exists("dev.table_columns", _has_precision_mismatch),
        "keys": col("has_other_keys"),
        "index": is_index & (dev_index != prod_index),
        "source": ~is_table & ~is_index & (dev_source != prod_source),
    }
    aspects = array_compact(
        array(*(when(has_drift, aspect) for aspect, has_drift in drift_checks.items()))
    )
    key_drift_tables = _find_tables_with_key_drift(
        objects.filter(is_table & col("side").isin(DEV, PROD))
    )
    shared_objects = pair_objects(objects, "inner").join(
        key_drift_tables.withColumn("has_other_keys", lit(True)), OBJECT_KEY, "left"
    )
    return shared_objects.select(*OBJECT_KEY, explode(aspects).alias("aspect"))


def _has_precision_mismatch(column: Column) -> Column:
    def is_mismatch(prod_column: Column) -> Column:
        same_name, same_type, same_precision, same_scale = (
            column[field].eqNullSafe(prod_column[field])
            for field in ("column_name", "data_type", "data_precision", "data_scale")
        )
        return same_name & same_type & ~(same_precision & same_scale)

    return exists("prod.table_columns", is_mismatch)


def _find_tables_with_key_drift(tables: DataFrame) -> DataFrame:
    """Return the tables with a key on only one side. Keys are compared by type, columns and referenced target.

    Constraint names differ between sides, so a foreign key is resolved to its parent table and columns
    where the export allows.
    """
    join_keys = ["pair_id", "side", "target"]
    targets = first_per_key(
        get_foreign_key_targets(tables), join_keys, ["parent_table", "parent_position"]
    )
    constraint_type = col("constraint.constraint_type")
    is_resolved = col("parent_table").isNotNull()
    key_signature = struct(
        constraint_type,
        _list("constraint.column_names"),
        "parent_table",
        _list("parent_key.column_names"),
        when(
            (constraint_type == "R") & ~is_resolved,
            struct("constraint.r_owner", "constraint.r_constraint_name"),
        ),
    )
    key_constraints = skew_safe_join(
        explode_constraints(tables).filter(constraint_type.isin("P", "U", "R")),
        targets,
        join_keys,
    )
    is_one_sided = bool_or(col("side") == DEV) != bool_or(col("side") == PROD)
    compared = key_constraints.groupBy(*OBJECT_KEY, key_signature).agg(
        is_one_sided.alias("is_one_sided")
    )
    return compared.filter("is_one_sided").select(*OBJECT_KEY).distinct()


def _list(column_name: str) -> Column:
    return coalesce(column_name, array())
