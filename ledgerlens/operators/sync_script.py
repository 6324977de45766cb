"""Render schema sync steps as an executable SQL script.

The plan's DDL describes each object as exported. A script must also be consistent across statements:
keys referenced by foreign keys must exist, a key implicitly creates its backing index, and a column's
nullability may be specified only if it changes. Steps that can't be run from the export alone become SQL comments.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    lit,
    regexp_replace,
    transform,
    when,
)

from ledgerlens.functions import ddl
from ledgerlens.functions.sql_text import concat_text
from ledgerlens.operators import catalog
from ledgerlens.operators.catalog import EXTRA, INDEX, MISSING, OBJECT_KEY, TABLE
from ledgerlens.operators.relational import union_all
from ledgerlens.operators.sync import CRITICAL, object_type_ordinal
from ledgerlens.operators.timelines import number_rows


def build_script_statements(steps: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each schema pair's script as one row per object, with ``statement_no`` giving the execution order.

    Every pair gets a header, so a pair that is already in sync still has a script. A pair with a
    circular dependency gets only a comment describing the cycle.
    """
    header = concat_text(
        "-- Brings PROD in step with DEV for schema pair ", col("pair_id")
    )
    rendered = steps.select(
        *OBJECT_KEY, "status", "sort_order", _statement().alias("statement")
    )
    statements = union_all([rendered, pairs.withColumn("statement", header)]).filter(
        col("statement") != ""
    )
    # Sort by type first so the order stays correct even if a type overflows its sort_order range.
    execution_order = [
        col("status").eqNullSafe(EXTRA),
        object_type_ordinal(),
        "sort_order",
        "object_name",
    ]
    numbered = number_rows(statements, ["pair_id"], execution_order, "statement_no")
    return numbered.select(
        "pair_id", "statement_no", "object_type", "object_name", "statement"
    )


def _statement() -> Column:
    status = col("status")
    object_type = col("object_type")
    name = ddl.quoted(col("object_name"))
    return (
        when(status == CRITICAL, _sql_comment(col("details")))
        .when(
            _index_backs_key("prod", "surplus_keys"),
            _sql_comment("Drop by hand: index ", name, " serves a key of PROD."),
        )
        .when(
            _index_backs_key("dev", "new_keys"),
            _sql_comment("Index ", name, " comes with the key on its columns."),
        )
        .when(status == EXTRA, catalog.drop_object_ddl())
        .when((object_type == TABLE) & (status == MISSING), _create_table_sql())
        .when(object_type == TABLE, _alter_table_sql())
        .when(object_type == INDEX, catalog.create_index_ddl())
        .otherwise(_create_routine_sql())
    )


def _create_table_sql() -> Column:
    def is_resolved(key: Column) -> Column:
        return ddl.is_key(key["parent_key"]).eqNullSafe(True)

    def build_unresolved_comment(key: Column) -> Column:
        constraint = key["constraint"]
        target = concat_text(
            ddl.quoted(constraint["r_owner"]),
            ".",
            ddl.quoted(constraint["r_constraint_name"]),
        )
        columns = ddl.format_identifier_list(constraint["column_names"])
        return _sql_comment(
            "Complete by hand: a foreign key on ",
            columns,
            " points to the unknown key ",
            target,
            ".",
        )

    statement = ddl.create_table(
        col("object_name"),
        transform("dev.table_columns", ddl.column_definition),
        transform("new_keys", _key_clause),
        transform(
            F.filter("foreign_keys", is_resolved),
            lambda key: _with_constraint_name(key["constraint"], ddl.reference(key)),
        ),
    )
    return concat_ws(
        "\n",
        transform(
            F.filter("foreign_keys", lambda key: ~is_resolved(key)),
            build_unresolved_comment,
        ),
        statement,
    )


def _alter_table_sql() -> Column:
    def alter_table(*action: Column | str) -> Column:
        return concat_text("ALTER TABLE ", ddl.quoted(col("object_name")), *action, ";")

    def add_or_modify_column(column_pair: Column) -> Column:
        dev = column_pair["dev"]
        prod = column_pair["prod"]
        is_required, was_required = (
            side["nullable"].eqNullSafe("N") for side in (dev, prod)
        )
        nullability = when(
            is_required != was_required,
            when(is_required, " NOT NULL").otherwise(" NULL"),
        )
        modify_sql = alter_table(" MODIFY ", ddl.format_name_and_type(dev), nullability)
        return when(
            prod.isNull(), alter_table(" ADD ", ddl.column_definition(dev))
        ).otherwise(modify_sql)

    def add_key(key: Column) -> Column:
        """Fall back to an unnamed UNIQUE if PROD has extra keys, as the name or a primary key may already exist."""
        unique_clause = concat_text(
            "UNIQUE ", ddl.format_identifier_list(key["column_names"])
        )
        return alter_table(
            " ADD ",
            when(array_size("surplus_keys") > 0, unique_clause).otherwise(
                _key_clause(key)
            ),
        )

    return concat_ws(
        "\n", transform("drift", add_or_modify_column), transform("new_keys", add_key)
    )


def _create_routine_sql() -> Column:
    """Build a routine's DDL, terminated by a slash on its own line because the source contains semicolons."""
    source = ddl.strip_schema_qualifier(col("dev.source_ddl"), col("dev.schema_owner"))
    portable = regexp_replace(
        source, r"\A(\s*CREATE\s+(?:OR\s+REPLACE\s+)?)EDITIONABLE\s+", "$1"
    )
    return coalesce(
        concat(portable, lit("\n/")),
        ddl.missing_ddl_comment(col("object_type"), col("object_name")),
    )


def _index_backs_key(side: str, keys_field: str) -> Column:
    """Check whether the index columns match a key in ``keys_field`` on a table that is not being dropped."""
    matches_key = exists(
        f"indexed.{keys_field}",
        lambda key: key["column_names"] == col(f"{side}.index_columns"),
    )
    return matches_key & ~col("indexed.status").eqNullSafe(EXTRA)


def _key_clause(key: Column) -> Column:
    key_type = when(key["constraint_type"] == "P", "PRIMARY KEY ").otherwise("UNIQUE ")
    return _with_constraint_name(
        key, concat_text(key_type, ddl.format_identifier_list(key["column_names"]))
    )


def _with_constraint_name(constraint: Column, clause: Column) -> Column:
    """Prefix the clause with its constraint name. Omit system-generated DEV names, which could collide in PROD."""
    name = constraint["constraint_name"]
    return concat_text(
        when(
            ~ddl.is_system_generated_name(name),
            concat_text("CONSTRAINT ", ddl.quoted(name), " "),
        ),
        clause,
    )


def _sql_comment(*parts: Column | str) -> Column:
    return regexp_replace(concat_text("-- ", *parts), r"[\r\n]", " ")
