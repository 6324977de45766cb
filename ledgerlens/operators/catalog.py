"""Diff the DEV and PROD sides of many pairs of exported database schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    get,
    initcap,
    lit,
    posexplode,
    size,
    struct,
    transform,
    upper,
    when,
)

from ledgerlens.functions import ddl
from ledgerlens.functions.sql_text import concat_text
from ledgerlens.operators.relational import first_per_key, skew_safe_join, nest
from ledgerlens.sources.scratch import materialize

DEV, PROD = "DEV", "PROD"
TABLE, INDEX = "TABLE", "INDEX"
ROUTINE_TYPES = ("PACKAGE", "PROCEDURE", "FUNCTION")
# Object types to compare, in creation order.
COMPARED_TYPES = (TABLE, INDEX, *ROUTINE_TYPES)
MISSING = "MISSING"
DIFFERENT = "DIFFERENT"
EXTRA = "EXTRA_IN_PROD"

OBJECT_KEY = ["pair_id", "object_type", "object_name"]


def filter_by_side(objects: DataFrame, side: str, *object_types: str) -> DataFrame:
    return objects.filter((col("side") == side) & _is_compared(*object_types))


def count_objects(objects: DataFrame) -> DataFrame:
    def sum_array_sizes(column: str) -> Column:
        return F.sum(coalesce(array_size(column), lit(0)))

    return objects.groupBy(
        "pair_id", "side", upper("schema_owner").alias("schema_owner"), "object_type"
    ).agg(
        count("*").alias("object_count"),
        count_if(ddl.is_system_generated_name(col("object_name"))).alias(
            "system_count"
        ),
        sum_array_sizes("table_columns.column_name").alias("column_count"),
        sum_array_sizes("table_constraints.constraint_type").alias("constraint_count"),
    )


def find_one_sided_objects(objects: DataFrame) -> DataFrame:
    """Return objects present on only one side, with ``status`` and ``details``. Definitions are not compared."""
    in_dev = bool_or(col("side") == DEV)
    in_prod = bool_or(col("side") == PROD)
    status = when(in_dev & ~in_prod, MISSING).when(in_prod & ~in_dev, EXTRA)
    statuses = (
        objects.filter(_is_compared(*COMPARED_TYPES))
        .groupBy(*OBJECT_KEY)
        .agg(status.alias("status"))
    )
    return statuses.filter(col("status").isNotNull()).withColumn(
        "details", one_sided_details()
    )


def one_sided_details() -> Column:
    suffix = when(col("status") == MISSING, " missing in PROD schema").otherwise(
        " exists in PROD but not in DEV"
    )
    return concat(initcap("object_type"), suffix)


def pair_objects(objects: DataFrame, how: str) -> DataFrame:
    """Join DEV and PROD into one row per object, with their definitions in the ``dev`` and ``prod`` structs."""
    definition = struct(
        *(column for column in objects.columns if column not in (*OBJECT_KEY, "side"))
    )
    dev, prod = (
        objects.filter(col("side") == side).select(
            *OBJECT_KEY, definition.alias(side.lower())
        )
        for side in (DEV, PROD)
    )
    return dev.join(prod, OBJECT_KEY, how)


def diff_objects(objects: DataFrame, *object_types: str) -> DataFrame:
    """Return the ``pair_objects`` rows of the given types that differ, with their ``status``.

    This is the diff's only DEV-to-PROD join. A table on both sides is DIFFERENT if it has ``drift``:
    DEV columns that are missing from PROD or differ in type, length or nullability. A table with only
    ``new_keys`` or ``surplus_keys`` (primary or unique keys with no key on the same columns on the
    other side) is included with a null status.
    """
    status = (
        when(col("prod").isNull(), MISSING)
        .when(col("dev").isNull(), EXTRA)
        .when((col("object_type") == TABLE) & (array_size("drift") > 0), DIFFERENT)
    )
    compared = (
        pair_objects(objects.filter(_is_compared(*object_types)), "full")
        .withColumns(
            {
                "new_keys": _unmatched_keys("dev", "prod"),
                "surplus_keys": _unmatched_keys("prod", "dev"),
            }
        )
        .withColumn("drift", _column_drift())
        .withColumn("status", status)
    )
    has_diff = (
        col("status").isNotNull()
        | (array_size("new_keys") > 0)
        | (array_size("surplus_keys") > 0)
    )
    return materialize(compared.filter(has_diff))


def with_foreign_keys(diffs: DataFrame, objects: DataFrame) -> DataFrame:
    """Add ``foreign_keys`` to the missing tables, each with its referenced ``parent_table`` and ``parent_key``."""
    missing_tables = diffs.filter(
        (col("status") == MISSING) & (col("object_type") == TABLE)
    ).select(*OBJECT_KEY, "dev.*")
    targets = first_per_key(
        get_foreign_key_targets(filter_by_side(objects, DEV, TABLE)),
        ["pair_id", "target"],
        ["parent_table", "parent_position"],
    )
    resolved = skew_safe_join(
        _get_foreign_keys(missing_tables), targets, ["pair_id", "target"]
    )
    foreign_keys = resolved.select(
        *OBJECT_KEY, "position", "constraint", "parent_table", "parent_key"
    )
    return nest(diffs, foreign_keys, OBJECT_KEY, "foreign_keys")


def with_indexed_table(diffs: DataFrame) -> DataFrame:
    """Add ``indexed`` to each index: its table's status and key differences, or null if the table is in sync."""
    tables = diffs.filter(col("object_type") == TABLE).select(
        "pair_id",
        col("object_name").alias("index_table"),
        struct("status", "new_keys", "surplus_keys").alias("indexed"),
    )
    index_table = when(
        col("object_type") == INDEX, coalesce("dev.index_table", "prod.index_table")
    )
    return diffs.withColumn("index_table", index_table).join(
        tables, ["pair_id", "index_table"], "left"
    )


def drift_count() -> Column:
    return size(array_distinct(array_compact("drift.dev.column_name"))).cast("bigint")


def drift_details() -> Column:
    descriptions = transform(
        "drift.dev",
        lambda column: concat_text(
            column["column_name"], " (", column["data_type"], ")"
        ),
    )
    return concat_text("Structure mismatch: ", array_join(descriptions, ", "))


def alter_table_ddl() -> Column:
    def build_statement(column_pair: Column) -> Column:
        return ddl.alter_column(
            col("object_name"),
            column_pair["dev"],
            exists=column_pair["prod"].isNotNull(),
        )

    return array_join(transform("drift", build_statement), "\n")


def create_table_ddl() -> Column:
    """Build the DDL for a missing table from its exported definition. Requires ``with_foreign_keys``."""
    primary_keys = F.filter(
        "dev.table_constraints", lambda constraint: constraint["constraint_type"] == "P"
    )
    return ddl.create_table(
        col("object_name"),
        transform("dev.table_columns", ddl.column_definition),
        transform(primary_keys, ddl.primary_key_clause),
        transform("foreign_keys", ddl.foreign_key_clause),
    )


def create_index_ddl() -> Column:
    return ddl.create_index(
        *map(
            col,
            ["object_name", "dev.index_table", "dev.index_columns", "dev.uniqueness"],
        )
    )


def create_routine_ddl() -> Column:
    return ddl.portable_source(
        *map(col, ["object_type", "object_name", "dev.schema_owner", "dev.source_ddl"])
    )


def drop_object_ddl() -> Column:
    """Build the DROP for an extra object, or null for an index on a dropped table. Requires ``with_indexed_table``."""
    is_dropped_with_table = col("indexed.status").eqNullSafe(EXTRA)
    return when(
        ~is_dropped_with_table, ddl.drop_object(col("object_type"), col("object_name"))
    )


def get_foreign_key_edges(objects: DataFrame) -> DataFrame:
    """Return the distinct child-to-parent table edges within each DEV schema, excluding self-references."""
    children = _get_foreign_keys(filter_by_side(objects, DEV, TABLE)).withColumnRenamed(
        "object_name", "child_table"
    )
    resolved = children.join(
        get_foreign_key_targets(filter_by_side(objects, DEV, TABLE)),
        ["pair_id", "target"],
    )
    edges = resolved.select("pair_id", "child_table", "parent_table")
    return edges.filter(col("child_table") != col("parent_table")).distinct()


def explode_constraints(tables: DataFrame) -> DataFrame:
    """Return one row per ``constraint``. For a same-schema foreign key, ``target`` names the referenced constraint."""
    constraint = col("constraint")
    is_same_schema_fk = (constraint["constraint_type"] == "R") & (
        constraint["r_owner"] == col("schema_owner")
    )
    exploded = tables.select(
        "*", posexplode("table_constraints").alias("position", "constraint")
    )
    return exploded.withColumn(
        "target", when(is_same_schema_fk, constraint["r_constraint_name"])
    )


def get_foreign_key_targets(tables: DataFrame) -> DataFrame:
    """Return every constraint as a candidate foreign key target."""
    return explode_constraints(tables).select(
        "pair_id",
        "side",
        col("constraint.constraint_name").alias("target"),
        col("object_name").alias("parent_table"),
        col("position").alias("parent_position"),
        col("constraint").alias("parent_key"),
    )


def _is_compared(*object_types: str) -> Column:
    is_system_index = (col("object_type") == INDEX) & ddl.is_system_generated_name(
        col("object_name")
    )
    return col("object_type").isin(*object_types) & ~is_system_index


def _get_foreign_keys(tables: DataFrame) -> DataFrame:
    return explode_constraints(tables).filter(col("constraint.constraint_type") == "R")


def _column_drift() -> Column:
    def pair_with_prod(column: Column) -> Column:
        name_matches = F.filter(
            "prod.table_columns",
            lambda other: other["column_name"] == column["column_name"],
        )
        return struct(column.alias("dev"), get(name_matches, 0).alias("prod"))

    def has_drift(column_pair: Column) -> Column:
        dev = column_pair["dev"]
        prod = column_pair["prod"]
        return (
            prod.isNull()
            | (dev["data_type"] != prod["data_type"])
            | (dev["data_length"] != prod["data_length"])
            | (dev["nullable"] != prod["nullable"])
        )

    columns_match = col("dev.table_columns") == col("prod.table_columns")
    return when(columns_match, None).otherwise(
        F.filter(transform("dev.table_columns", pair_with_prod), has_drift)
    )


def _unmatched_keys(side: str, other_side: str) -> Column:
    def is_unmatched(key: Column) -> Column:
        has_match = exists(
            f"{other_side}.table_constraints",
            lambda other: ddl.is_key(other)
            & other["column_names"].eqNullSafe(key["column_names"]),
        )
        return ddl.is_key(key) & ~coalesce(has_match, lit(False))

    return F.filter(f"{side}.table_constraints", is_unmatched)
