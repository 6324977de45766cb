"""Derive the student deletes that cascade from the group deletes in an ordered batch.

Each write that assigns a student to a group is tagged with the ``seq`` of that group's next delete
(the ``doom`` column). Each student can then be replayed independently of groups and other students.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerlens.operators.changes import DELETE, INSERT, as_initial_inserts
from ledgerlens.operators.relational import skew_safe_join, union_all
from ledgerlens.operators.replay import replay_slices, slice_for_replay
from ledgerlens.operators.timelines import (
    SLICE,
    Timelines,
    descending,
    previous_non_null,
)
from ledgerlens.sources.scratch import materialize_with_count


def derive_cascade_deletes(
    students: DataFrame, changes: DataFrame, group_deletes: DataFrame, max_rows: int
) -> DataFrame:
    """Return a student DELETE for each cascade, with the ``seq``, user and timestamp of the group delete.

    ``changes`` holds the student statements and ``group_deletes`` the group deletes that took effect.
    ``max_rows`` is an upper bound on the combined row count of the three inputs.
    """
    statements = union_all(
        [changes.filter(col("row_id").isNotNull()), as_initial_inserts(students)]
    )
    candidate_writes, _ = materialize_with_count(
        _with_next_group_delete(
            statements.select("row_id", "seq", "op", "group_id"),
            group_deletes,
            max_rows,
        )
    )
    candidate_history = skew_safe_join(
        statements,
        candidate_writes.select("row_id").distinct(),
        "row_id",
        "left_semi",
        max_rows,
    )
    annotated = (
        union_all([candidate_history, candidate_writes])
        .groupBy("row_id", "seq", "op")
        .agg(F.max("doom").alias("doom"))
    )
    annotated, row_count = materialize_with_count(annotated)
    slices = slice_for_replay(annotated, ["row_id"], ["seq"], row_count)
    carries_over = col("survived") & (col(SLICE) < slices.last_slice)

    def carry_over_state(replayed: DataFrame) -> DataFrame:
        next_slice = (col(SLICE) + 1).alias(SLICE)
        return replayed.filter(carries_over).select(
            "row_id", next_slice, lit(INSERT).alias("op"), "doom"
        )

    results = replay_slices(
        slices,
        ["seq", "op", "doom"],
        _replay_student_cascades,
        "doom bigint, survived boolean",
        carry_over_state,
    )
    cascade_deletes = results.filter(~carries_over).select(
        "row_id", col("doom").alias("seq")
    )
    return cascade_deletes.join(
        group_deletes.select("seq", "op", "db_user", "changed_at"), "seq"
    )


def _with_next_group_delete(
    statements: DataFrame, group_deletes: DataFrame, max_rows: int
) -> DataFrame:
    """Return the statements whose group is later deleted, with the ``seq`` of the next such delete as ``doom``."""
    deletes = group_deletes.select(
        col("row_id").alias("group_id"), "seq", col("seq").alias("deleted_at")
    )
    candidates = skew_safe_join(
        statements,
        deletes.select("group_id").distinct(),
        "group_id",
        "left_semi",
        max_rows,
    )
    latest_first = [*descending(col("seq")), "row_id"]
    events, event_count = materialize_with_count(union_all([candidates, deletes]))
    timelines = Timelines.of(events, ["group_id"], latest_first, size=event_count)
    annotated = timelines.look_back(doom=previous_non_null(col("deleted_at"))).rows
    return annotated.dropna(subset=["row_id", "doom"]).select(
        "row_id", "seq", "op", "doom"
    )


def _replay_student_cascades(statements: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each cascade that fires between statements, then the pending ``doom`` if the student still exists."""
    exists, pending_delete_seq = False, None
    for seq, op, next_delete_seq in statements:
        if exists and pending_delete_seq is not None and pending_delete_seq < seq:
            yield pending_delete_seq, False
            exists = False
        if op == DELETE:
            exists = False
        elif exists != (op == INSERT):
            exists, pending_delete_seq = True, next_delete_seq
    if exists:
        yield pending_delete_seq, True
