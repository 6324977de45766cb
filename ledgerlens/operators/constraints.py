"""ID sequences, uniqueness checks and cascade deletes, each evaluated against the pre-batch roster."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when

from ledgerlens.errors import ErrorCode
from ledgerlens.operators.changes import DELETE, INSERT, UPDATE, is_op
from ledgerlens.operators.relational import skew_safe_join
from ledgerlens.operators.timelines import number_rows

GROUP, STUDENT = "GROUP", "STUDENT"
ROW_KEY = ["entity", "row_id"]


def is_entity(*entities: str) -> Column:
    return col("entity").isin(*entities)


def assign_missing_ids(roster: DataFrame, changes: DataFrame) -> DataFrame:
    """Assign the entity's next ID to each INSERT without a ``row_id`` and flag it ``is_generated``.

    Each sequence starts above every ID in the roster and the batch, so it never collides with an explicit ID.
    """
    needs_id = is_op(INSERT) & col("row_id").isNull()
    used_ids = roster.select(*ROW_KEY).unionByName(changes.select(*ROW_KEY))
    max_ids = used_ids.groupBy("entity").agg(
        coalesce(F.max("row_id"), lit(0)).alias("base")
    )
    numbered = number_rows(changes.filter(needs_id), ["entity"], ["seq"])
    generated = skew_safe_join(numbered, max_ids, "entity").withColumn(
        "row_id", col("base") + col("place")
    )
    explicit = changes.filter(~needs_id).withColumn("is_generated", lit(False))
    return explicit.unionByName(
        generated.select(*changes.columns, lit(True).alias("is_generated"))
    )


def assign_ids_after(
    last_ids: Mapping[str, int], changes: DataFrame, batch_size: int
) -> DataFrame:
    """Assign IDs like ``assign_missing_ids``, given the batch size and the last value of each sequence."""
    needs_id = is_op(INSERT) & col("row_id").isNull()
    base_id = coalesce(
        *(when(is_entity(entity), lit(last_id)) for entity, last_id in last_ids.items())
    )
    numbered = number_rows(
        changes.filter(needs_id), ["entity"], ["seq"], size=batch_size
    )
    return changes.filter(~needs_id).unionByName(
        numbered.withColumn("row_id", base_id + col("place")).drop("place")
    )


def find_id_conflicts(roster: DataFrame, changes: DataFrame) -> DataFrame:
    """Check each INSERT with an ID for a duplicate in the table or in an earlier INSERT of the batch."""
    inserts = changes.filter(is_op(INSERT) & col("row_id").isNotNull()).select(
        "seq", *ROW_KEY
    )
    first_inserts = (
        inserts.groupBy(*ROW_KEY)
        .agg(F.min("seq").alias("first_seq"))
        .join(roster.select(*ROW_KEY, lit(True).alias("in_table")), ROW_KEY, "left")
    )
    conflict_columns = _conflict_columns(
        col("in_table"), col("seq") > col("first_seq"), ErrorCode.ID_TAKEN
    )
    return skew_safe_join(inserts, first_inserts, ROW_KEY).select(
        *inserts.columns, *conflict_columns
    )


def find_unique_conflicts(
    table: DataFrame, changes: DataFrame, column: str
) -> DataFrame:
    """Check each INSERT and UPDATE of one entity for a unique value that another row has or wrote first."""
    existing_values = table.groupBy(column).agg(
        count("*").alias("holders"), F.min("row_id").alias("holder")
    )
    used_by_other_row = (col("holders") > 1) | ~col("row_id").eqNullSafe(col("holder"))
    writes = skew_safe_join(
        changes.filter(is_op(INSERT, UPDATE)), existing_values, column
    ).select(
        "seq",
        "row_id",
        column,
        (col("holders").isNotNull() & used_by_other_row).alias("in_table"),
    )
    first_writes = (
        writes.filter(~col("in_table"))
        .groupBy(column)
        .agg(F.min("seq").alias("first_seq"), min_by("row_id", "seq").alias("first_id"))
    )
    is_other_row = coalesce(col("row_id") != col("first_id"), lit(True))
    conflict_columns = _conflict_columns(
        col("in_table"),
        (col("seq") > col("first_seq")) & is_other_row,
        ErrorCode.NAME_TAKEN,
    )
    # Without a shuffle between the two joins, neither could split a skewed partition.
    return skew_safe_join(writes.hint("rebalance"), first_writes, column).select(
        "seq", "row_id", column, *conflict_columns
    )


def classify_cascade_deletes(roster: DataFrame, changes: DataFrame) -> DataFrame:
    """Label each roster row as kept, deleted or cascaded (``fate``) when group deletes cascade to students."""
    requested_ids = (
        changes.filter(is_entity(GROUP) & is_op(DELETE)).select("row_id").distinct()
    )
    deleted_groups = (
        roster.filter(is_entity(GROUP))
        .join(requested_ids, "row_id", "left_semi")
        .select(col("row_id").alias("gone"))
    )
    group_key = when(is_entity(GROUP), col("row_id")).when(
        is_entity(STUDENT), col("group_id")
    )
    outcome = (
        when(col("gone").isNull(), "kept")
        .when(is_entity(GROUP), "deleted")
        .otherwise("cascaded")
    )
    return skew_safe_join(roster, deleted_groups, group_key == col("gone")).select(
        *roster.columns, outcome.alias("fate")
    )


def _conflict_columns(
    has_table_conflict: Column, has_batch_conflict: Column, code: ErrorCode
) -> list[Column]:
    conflict_source = when(has_table_conflict, "table").when(
        has_batch_conflict, "batch"
    )
    return [
        conflict_source.alias("clash"),
        when(conflict_source.isNotNull(), code.value).alias("error_code"),
    ]
