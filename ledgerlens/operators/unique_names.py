"""Find statements in an ordered batch that violate the unique constraint on ``name`` when they execute.

Rejections cascade: a rejected statement leaves the old name in use, which can block a later statement
on another row. Only rows that hold or request the same name as another row are replayed. Their statements
are sliced into ``seq`` ranges, which stay balanced regardless of skew on a name or row.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lit, struct

from ledgerlens.operators.changes import (
    DELETE,
    INSERT,
    UPDATE,
    as_initial_inserts,
    is_op,
)
from ledgerlens.operators.relational import skew_safe_join, union_all
from ledgerlens.operators.replay import replay_slices, slice_for_replay
from ledgerlens.operators.timelines import SLICE, preceding_rows_window
from ledgerlens.sources.scratch import materialize_with_count

# Synthetic ops that initialize a slice's state: an existing row with its name, and the row count for a name.
_EXISTS, _HOLDERS = "EXISTS", "HOLDERS"


def find_name_conflicts(table: DataFrame, changes: DataFrame, size: int) -> DataFrame:
    """Return the ``seq`` of each INSERT or UPDATE that fails only because of a duplicate name.

    ``size`` is an upper bound on the row count of both inputs.
    """
    table = table.select("row_id", "name")
    changes = changes.select("seq", "op", "row_id", "name").filter(
        col("row_id").isNotNull()
    )
    row_names = table.unionByName(
        changes.filter(is_op(INSERT, UPDATE)).select("row_id", "name")
    ).dropna()
    shared_names = (
        row_names.groupBy("name")
        .agg((F.min("row_id") < F.max("row_id")).alias("contested"))
        .filter("contested")
    )
    candidate_ids = (
        skew_safe_join(row_names, shared_names, "name", "left_semi", size)
        .select("row_id")
        .distinct()
    )
    events = union_all([changes, as_initial_inserts(table)])
    candidate_events, event_count = materialize_with_count(
        skew_safe_join(events, candidate_ids, "row_id", "left_semi", size)
    )

    statements = slice_for_replay(
        candidate_events.filter(col("seq").isNotNull()), [], ["seq"], event_count
    )
    initial_rows = candidate_events.filter(col("seq").isNull()).withColumn(
        SLICE, lit(-1)
    )
    results = replay_slices(
        statements,
        inputs=["seq", "op", "row_id", "name", "holders"],
        walk=_replay_statements,
        outputs="seq bigint, op string, row_id bigint, name string, refused boolean",
        first_openings=_compute_initial_states(statements.sliced, initial_rows),
        next_openings=lambda replayed: _compute_initial_states(
            statements.sliced,
            union_all([initial_rows, replayed.filter(~col("refused"))]),
        ),
    )
    return results.filter("refused").select("seq")


def _replay_statements(events: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each statement that passes the ``row_id`` existence check, flagging those with a name conflict."""
    names_by_id, name_counts = {}, Counter()
    for seq, op, row_id, name, name_count in events:
        if op == _EXISTS:
            names_by_id[row_id] = name
        elif op == _HOLDERS:
            name_counts[name] = name_count
        elif (row_id in names_by_id) != (op == INSERT):
            current_name = names_by_id.get(row_id)
            has_conflict = (
                op != DELETE
                and name is not None
                and name_counts[name] > int(name == current_name)
            )
            yield seq, op, row_id, name, has_conflict
            if has_conflict:
                continue
            name_counts[names_by_id.pop(row_id, None)] -= 1
            if op != DELETE:
                names_by_id[row_id] = name
                name_counts[name] += 1


def _compute_initial_states(
    statements: DataFrame, applied_changes: DataFrame
) -> DataFrame:
    """Compute the initial state of the rows and names each slice references, from earlier slices' ``applied_changes``.

    Inputs are pre-aggregated to one row per key and slice, so window partition size is bounded by the slice count.
    """
    after_images = applied_changes.select(
        "row_id", SLICE, struct("seq", "op", "name").alias("after")
    )
    states = (
        union_all([after_images, statements.select("row_id", SLICE)])
        .groupBy("row_id", SLICE)
        .agg(F.max("after").alias("after"))
        .withColumn(
            "before",
            last("after", ignorenulls=True).over(
                preceding_rows_window(["row_id"], [SLICE])
            ),
        )
    )
    existing = states.filter(col("before.op") != DELETE)

    count_deltas = union_all(
        [
            states.filter(col("after.op") != DELETE).select(
                "after.name", SLICE, lit(1).alias("shift")
            ),
            existing.filter(col("after").isNotNull()).select(
                "before.name", SLICE, lit(-1).alias("shift")
            ),
            statements.select("name", SLICE, lit(True).alias("wanted")),
        ]
    )
    name_counts = (
        count_deltas.filter(col("name").isNotNull())
        .groupBy("name", SLICE)
        .agg(F.sum("shift").alias("shift"), F.max("wanted").alias("wanted"))
        .withColumn(
            "holders", F.sum("shift").over(preceding_rows_window(["name"], [SLICE]))
        )
        .filter(col("wanted") & (col("holders") > 0))
    )
    return union_all(
        [
            existing.select(SLICE, lit(_EXISTS).alias("op"), "row_id", "before.name"),
            name_counts.select(SLICE, lit(_HOLDERS).alias("op"), "name", "holders"),
        ]
    )
