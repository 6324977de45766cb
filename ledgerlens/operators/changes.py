"""Ordered batches of INSERT, UPDATE and DELETE statements against a keyed table.

A batch has the columns ``seq`` (execution order) and ``op``, plus the table's key and the new values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from ledgerlens.operators.relational import first_per_key, last_per_key, union_all
from ledgerlens.operators.timelines import Timelines, previous_non_null

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"


def is_op(*ops: str) -> Column:
    return col("op").isin(*ops)


def took_effect() -> Column:
    return col("outcome").isin("inserted", "updated", "deleted")


def as_initial_inserts(table: DataFrame) -> DataFrame:
    """Convert a table's rows to INSERTs with a null ``seq``, so they sort before every statement."""
    return table.withColumns({"seq": lit(None).cast("bigint"), "op": lit(INSERT)})


def evaluate_changes(
    table: DataFrame,
    changes: DataFrame,
    key: str,
    value_columns: Sequence[str],
    max_rows: int | None = None,
) -> DataFrame:
    """Add each change's ``outcome`` under sequential execution and the ``old`` values it replaces.

    No replay is needed: a key exists after an INSERT and is absent after a DELETE, whether or not
    the statement succeeded, so the latest preceding INSERT or DELETE determines the outcome. Pass
    ``max_rows``, an upper bound on the batch size, to avoid a count.
    """
    has_key = col(key).isNotNull()
    key_exists = coalesce("held", lit(False))
    outcome = (
        when(
            is_op(INSERT) & has_key,
            when(key_exists, "already_exists").otherwise("inserted"),
        )
        .when(is_op(UPDATE, DELETE) & ~key_exists, "not_found")
        .when(is_op(UPDATE), "updated")
        .when(is_op(DELETE), "deleted")
        .otherwise("error")
    )
    affected_rows = table.select(key, *value_columns).join(
        changes.select(key).distinct(), key, "left_semi"
    )
    histories = (
        Timelines.of(changes.filter(has_key), [key], ["seq"], size=max_rows)
        .including(as_initial_inserts(affected_rows))
        .look_back(held=previous_non_null(when(is_op(INSERT, DELETE), is_op(INSERT))))
        .look_back(
            written=previous_non_null(
                when(outcome.isin("inserted", "updated"), struct(*value_columns))
            )
        )
    )
    evaluated = union_all(
        [histories.rows.filter(col("seq").isNotNull()), changes.filter(~has_key)]
    )
    old_values = when(col("outcome").isin("updated", "deleted"), col("written"))
    return evaluated.withColumn("outcome", outcome).select(
        *changes.columns, "outcome", old_values.alias("old")
    )


def get_latest_changes(
    applied_changes: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return the ``op`` and values of the latest change per key. All input changes must have taken effect."""
    return last_per_key(
        applied_changes.select(key, "seq", "op", *value_columns), [key], ["seq"]
    )


def apply_changes(table: DataFrame, applied_changes: DataFrame, key: str) -> DataFrame:
    """Merge upserts and deletes into the table. All input changes must have taken effect."""
    latest_changes = get_latest_changes(
        applied_changes, key, [column for column in table.columns if column != key]
    )
    unchanged_rows = table.join(
        applied_changes.select(key).distinct(), key, "left_anti"
    )
    return unchanged_rows.unionByName(
        latest_changes.filter(~is_op(DELETE)).select(*table.columns)
    )


def roll_back_changes(
    table: DataFrame, evaluated_changes: DataFrame, key: str
) -> DataFrame:
    """Restore each key to its state before its first successful change.

    ``evaluated_changes`` must be the most recent changes for their keys.
    """
    first_changes = first_per_key(
        evaluated_changes.filter(took_effect()).select(key, "seq", "old"),
        [key],
        ["seq"],
    )
    restored_rows = first_changes.filter(col("old").isNotNull()).select(key, "old.*")
    return table.join(first_changes, key, "left_anti").unionByName(restored_rows)


def delete_first_rows(table: DataFrame, key: str, count: int) -> tuple[DataFrame, int]:
    """Delete the ``count`` lowest keys and return the remaining table and the number of rows deleted."""
    deleted_count, max_deleted_key = (
        table.select(key)
        .orderBy(key)
        .limit(count)
        .agg(F.count("*"), F.max(key))
        .first()
    )
    return (
        table.filter(col(key) > max_deleted_key) if deleted_count else table
    ), deleted_count
