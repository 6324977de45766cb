"""Maintain a stored students table from statements that may arrive out of order.

The first run on a store starts from the ``initial`` rows, and later runs from the stored state. Each statement
is stored with its outcome and its row's before image, so a run processes exactly those with a new ``seq``.
A late-arriving statement rolls back only its own row, using those images, and replays that row's later statements.
Any outcome that changes is revoked and its replacement appended. Published records are immutable.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerlens.operators.changes import (
    apply_changes,
    evaluate_changes,
    roll_back_changes,
    took_effect,
)
from ledgerlens.operators.constraints import STUDENT, is_entity
from ledgerlens.operators.history import LOG_MARKS, audit_images, number_audit_records
from ledgerlens.operators.relational import null_safe_anti_join
from ledgerlens.operators.roster import STUDENT_VALUES
from ledgerlens.session import run_concurrently
from ledgerlens.sources.parted_table import REVISION, Journal, PartedTable
from ledgerlens.sources.scratch import materialize, materialize_with_count
from ledgerlens.sources.store import Commit, Store

STUDENTS = PartedTable("students", ["row_id"])
OUTCOMES = Journal("outcomes", ["row_id"], marks=["seq"], identity=["seq"])
AUDIT = Journal(
    "student_audit", ["row_id"], marks=["seq", *LOG_MARKS], identity=["seq"]
)

_EFFECT_COLUMNS = ["seq", "outcome", "old"]


def apply_student_changes(
    store: Store, initial: DataFrame, changes: DataFrame, audited: bool = False
) -> None:
    """Update ``students``, and append the outcome of each student statement to ``outcomes``.

    If ``audited``, also append the before and after images of each changed student to ``student_audit``.
    """
    statements = changes.filter(is_entity(STUDENT))
    if OUTCOMES.name not in store:
        with store.commit() as commit:
            _apply_initial_batch(commit, initial, statements, audited)
        return
    pending, batch_size = materialize_with_count(
        OUTCOMES.unseen(store, statements, "seq")
    )
    if batch_size:
        with store.commit() as commit:
            _apply_incremental_batch(store, commit, pending, batch_size, audited)


def read_corrections(store: Store) -> DataFrame:
    """Return outcomes superseded by late statements, with their original ``revision`` and the current outcome.

    The ``was_*`` columns hold the revoked outcome and before image. Only the affected students' partitions are read.
    """
    revoked = store.read(
        OUTCOMES.revoked, store.read(OUTCOMES.name, only=lambda folder: False)
    )
    outcome_columns = {
        "outcome": col("outcome"),
        **{f"old_{name}": col("old")[name] for name in STUDENT_VALUES},
    }
    previous = revoked.select(
        "seq",
        REVISION,
        *(column.alias(f"was_{name}") for name, column in outcome_columns.items()),
    )
    current = OUTCOMES.near(store, revoked, within="seq").withColumns(outcome_columns)
    return current.select("seq", "op", "row_id", *outcome_columns).join(previous, "seq")


def _apply_initial_batch(
    commit: Commit, initial: DataFrame, statements: DataFrame, audited: bool
) -> None:
    batch_size, initial_count = run_concurrently(
        commit.spark, statements.count, initial.count
    )
    outcomes = OUTCOMES.append(
        commit,
        evaluate_changes(initial, statements, "row_id", STUDENT_VALUES, batch_size),
        batch_size,
    )
    students = apply_changes(initial, outcomes.filter(took_effect()), "row_id")
    STUDENTS.append(commit, students, initial_count + batch_size)
    if audited:
        _append_audit_records(commit, outcomes, batch_size)


def _apply_incremental_batch(
    store: Store, commit: Commit, pending: DataFrame, batch_size: int, audited: bool
) -> None:
    min_seqs = materialize(
        pending.dropna(subset="row_id").groupBy("row_id").agg(F.min("seq").alias("seq"))
    )
    keys = min_seqs.select("row_id")

    def read_after_min_seq(journal: Journal) -> DataFrame:
        rows = journal.near(store, min_seqs, since="seq")
        return (
            rows.join(min_seqs.toDF("row_id", "turn"), "row_id")
            .filter("seq > turn")
            .select(*rows.columns)
        )

    reverted, reverted_count = materialize_with_count(read_after_min_seq(OUTCOMES))
    students = roll_back_changes(STUDENTS.fetch(store, keys), reverted, "row_id")
    statements, batch_size = (
        pending.unionByName(reverted.select(*pending.columns)),
        batch_size + reverted_count,
    )
    outcomes = materialize(
        evaluate_changes(students, statements, "row_id", STUDENT_VALUES, batch_size)
    )
    superseded, superseded_count = materialize_with_count(
        null_safe_anti_join(reverted, outcomes, _EFFECT_COLUMNS)
    )
    new_outcomes, *_ = run_concurrently(
        store.spark,
        lambda: OUTCOMES.append(
            commit, null_safe_anti_join(outcomes, reverted, _EFFECT_COLUMNS), batch_size
        ),
        lambda: OUTCOMES.revoke(commit, superseded, superseded_count),
        lambda: STUDENTS.replace_keys(
            commit,
            keys,
            apply_changes(students, outcomes.filter(took_effect()), "row_id"),
        ),
    )
    if audited:
        AUDIT.revoke(
            commit,
            read_after_min_seq(AUDIT).join(superseded, "seq", "left_semi"),
            superseded_count,
        )
        _append_audit_records(commit, new_outcomes, batch_size)


def _append_audit_records(commit: Commit, outcomes: DataFrame, batch_size: int) -> None:
    audit_records = outcomes.filter(took_effect()).select(
        *audit_images(STUDENT_VALUES), "row_id"
    )
    last_id, last_time = (commit.highest(AUDIT.name, column) for column in LOG_MARKS)
    AUDIT.append(
        commit,
        number_audit_records(audit_records, ["seq"], last_id, last_time, batch_size),
        batch_size,
    )
