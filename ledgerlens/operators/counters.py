"""Maintain ``c_val``, the stored student count of a group. Decrements are floored at 0."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from ledgerlens.operators.changes import (
    DELETE,
    INSERT,
    UPDATE,
    as_initial_inserts,
    is_op,
)
from ledgerlens.operators.relational import count_children, union_all
from ledgerlens.operators.timelines import (
    Timelines,
    prefix_max,
    prefix_sum,
    previous_non_null,
)


def get_membership_deltas(applied_changes: DataFrame) -> DataFrame:
    """Convert applied student changes to a ``delta`` of -1 for the old group and +1 for the new group."""
    old_group_id = col("old.group_id")
    new_group_id = when(~is_op(DELETE), col("group_id"))

    def build_delta(group_id: Column, delta: int) -> Column:
        return struct(group_id.alias("row_id"), lit(delta).alias("delta"))

    return (
        applied_changes.filter(~old_group_id.eqNullSafe(new_group_id))
        .select(
            "seq",
            "db_user",
            "changed_at",
            inline(array(build_delta(old_group_id, -1), build_delta(new_group_id, 1))),
        )
        .filter(col("row_id").isNotNull())
    )


def build_group_history(
    groups: DataFrame,
    deltas: DataFrame,
    applied_changes: DataFrame | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Return each group's history: its ``applied_changes``, plus an UPDATE per membership delta while it exists.

    A floored counter has a closed form (Lindley, 1952): the running sum of the deltas plus the
    running maximum of an offset (``lift``). An offset shifts that sum to the inserted value, or to 0
    after a decrement. Tagging each offset with the ``seq`` of the INSERT that created the group
    resets the maximum at that INSERT.
    """
    is_delta = col("op").isNull()
    running_sum = col("net")
    lifecycle_event = col("life")
    offset = when(
        is_op(INSERT),
        _floor_offset(col("seq"), coalesce("c_val", lit(0)) - running_sum),
    ).when(col("delta") < 0, _floor_offset(lifecycle_event["seq"], 1 - running_sum))
    events = (
        Timelines.of(
            deltas if applied_changes is None else union_all([deltas, applied_changes]),
            ["row_id"],
            ["seq"],
            size=max_rows,
        )
        .including(as_initial_inserts(groups))
        .look_back(
            net=prefix_sum(col("delta")),
            life=previous_non_null(
                when(is_op(INSERT, DELETE), struct("seq", "op", "c_val"))
            ),
            counted=previous_non_null(when(is_delta, True).when(is_op(INSERT), False)),
            named=previous_non_null(when(is_op(INSERT, UPDATE), struct("name"))),
        )
        .look_back(lift=prefix_max(offset))
        .rows.filter(
            col("seq").isNotNull() & (~is_delta | (lifecycle_event["op"] == INSERT))
        )
    )
    count_before = when(col("counted"), running_sum + col("lift.height")).otherwise(
        lifecycle_event["c_val"]
    )
    count_after = (
        when(is_op(INSERT), col("c_val"))
        .when(~is_delta, count_before)
        .when(col("delta") > 0, coalesce(count_before, lit(0)) + 1)
        .otherwise(greatest(count_before - 1, lit(0)))
    )
    return events.select(
        "seq",
        "db_user",
        "changed_at",
        "delta",
        coalesce("op", lit(UPDATE)).alias("op"),
        "row_id",
        when(is_delta, col("named.name")).otherwise(col("name")).alias("name"),
        count_after.alias("c_val"),
        when(
            is_delta | ~is_op(INSERT), struct("named.name", count_before.alias("c_val"))
        ).alias("old"),
    )


def compute_counter_drift(groups: DataFrame, students: DataFrame) -> DataFrame:
    """Return each group with its actual ``student_count`` and ``drift``, the stored count minus the actual count."""
    group_counts = count_children(
        groups.withColumnRenamed("row_id", "group_id"),
        students,
        "group_id",
        "student_count",
    )
    return group_counts.withColumn(
        "drift", coalesce("c_val", lit(0)) - col("student_count")
    )


def _floor_offset(insert_seq: Column, offset: Column) -> Column:
    return struct(insert_seq.alias("life_began"), offset.alias("height"))
