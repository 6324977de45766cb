"""Apply DML statements to groups and students while enforcing all roster rules.

The rules have no circular dependencies, so they are evaluated in order: groups and their unique name
constraint, then students and cascading deletes, and finally the group counters.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, explode, lit, when

from ledgerlens.errors import ErrorCode
from ledgerlens.operators.cascades import derive_cascade_deletes
from ledgerlens.operators.changes import (
    DELETE,
    INSERT,
    UPDATE,
    apply_changes,
    is_op,
    evaluate_changes,
    took_effect,
)
from ledgerlens.operators.constraints import GROUP, ROW_KEY, STUDENT, is_entity
from ledgerlens.operators.counters import build_group_history, get_membership_deltas
from ledgerlens.operators.history import audit_images
from ledgerlens.operators.relational import union_all
from ledgerlens.operators.unique_names import find_name_conflicts
from ledgerlens.sources.scratch import materialize, materialize_with_count

GROUP_VALUES = ["name", "c_val"]
STUDENT_VALUES = ["group_id", "name"]


@dataclass(frozen=True)
class AppliedBatch:
    """The ``failed`` statements, and at most ``audit_size`` unnumbered ``audit`` records, one per changed row."""

    failed: DataFrame
    audit: DataFrame
    audit_size: int


def is_known_statement() -> Column:
    """Check whether a statement has a supported entity and operation. Other statements are ignored."""
    return is_entity(GROUP, STUDENT) & is_op(INSERT, UPDATE, DELETE)


def audit_order() -> list[Column]:
    """Return the sort order for audit records: by statement, then students before groups, then by id."""
    return [col("seq"), is_entity(GROUP), coalesce("old_id", "new_id")]


def select_groups(roster: DataFrame) -> DataFrame:
    return roster.filter(is_entity(GROUP)).select("row_id", *GROUP_VALUES)


def select_students(roster: DataFrame) -> DataFrame:
    return roster.filter(is_entity(STUDENT)).select("row_id", *STUDENT_VALUES)


def evaluate_student_changes(students: DataFrame, changes: DataFrame) -> DataFrame:
    return evaluate_changes(
        students, changes.filter(is_entity(STUDENT)), "row_id", STUDENT_VALUES
    )


def update_group_counters(roster: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the groups with their counters updated by the student statements only."""
    # An INSERT without an id adds a student that no other statement can reference.
    is_keyless_insert = is_op(INSERT) & col("row_id").isNull()
    applied = evaluate_student_changes(select_students(roster), changes).filter(
        took_effect() | is_keyless_insert
    )
    group_history = materialize(
        build_group_history(
            select_groups(roster), materialize(get_membership_deltas(applied))
        )
    )
    return apply_changes(select_groups(roster), group_history, "row_id")


def select_relevant_rows(roster: DataFrame, statements: DataFrame) -> DataFrame:
    """Return the roster rows that the statements can modify or depend on.

    These are the referenced rows and groups, the members of deleted groups, the current groups of
    referenced students, and the groups that already use a requested name. A small batch is broadcast,
    so the remaining rows are only scanned.
    """

    def build_key(condition: Column, prefix: Column | str, value_col: str) -> Column:
        return when(condition, concat(lit(prefix), lit(" "), col(value_col)))

    pk = build_key(lit(True), col("entity"), "row_id")
    fk = build_key(is_entity(STUDENT), GROUP, "group_id")
    name_key = build_key(is_entity(GROUP), "name", "name")
    cascade_key = build_key(is_entity(GROUP) & is_op(DELETE), "in", "row_id")
    referenced = roster.join(statements, ROW_KEY, "left_semi")
    lookup_keys = statements.select(
        explode(array(pk, fk, name_key, cascade_key))
    ).union(referenced.select(fk))
    membership_key = build_key(is_entity(STUDENT), "in", "group_id")
    keyed_roster = roster.withColumn(
        "mention", explode(array(pk, name_key, membership_key))
    )
    matched = keyed_roster.join(
        materialize(lookup_keys.toDF("mention").distinct()), "mention", "left_semi"
    )
    return matched.select(*roster.columns).distinct()


def apply_statements(
    roster: DataFrame, statements: DataFrame, size: int
) -> AppliedBatch:
    """Compute the result of executing supported statements sequentially. Every INSERT must already have an id.

    ``size`` is the combined row count of ``roster`` and ``statements``.
    """
    groups = select_groups(roster)
    students = select_students(roster)
    group_results, _ = materialize_with_count(
        _evaluate_group_changes(groups, statements.filter(is_entity(GROUP)), size)
    )
    group_changes = group_results.filter(took_effect())

    student_statements = statements.filter(is_entity(STUDENT))
    cascades, cascade_count = materialize_with_count(
        derive_cascade_deletes(
            students, student_statements, group_changes.filter(is_op(DELETE)), size
        )
    )
    with_cascades = union_all(
        [student_statements, cascades.withColumn("is_cascade", lit(True))]
    )
    student_results, student_result_count = materialize_with_count(
        evaluate_changes(
            students, with_cascades, "row_id", STUDENT_VALUES, size + cascade_count
        )
    )
    student_changes = student_results.filter(took_effect())

    # Cascading deletes don't update counters because their group has already been deleted.
    deltas = get_membership_deltas(student_changes.filter(col("is_cascade").isNull()))
    group_history, history_count = materialize_with_count(
        build_group_history(groups, deltas, group_changes, 2 * size)
    )

    failed = union_all(
        [group_results.drop("old"), student_results.drop("old", "is_cascade")]
    ).filter(~took_effect())
    error_code = when(
        col("outcome") == "already_exists", ErrorCode.ID_TAKEN.value
    ).when(col("outcome") == "name_taken", ErrorCode.NAME_TAKEN.value)
    return AppliedBatch(
        failed=failed.withColumn("error_code", error_code),
        audit=_union_entities(
            group_history.select(*audit_images(GROUP_VALUES)),
            student_changes.select(*audit_images(STUDENT_VALUES)),
        ),
        audit_size=history_count + student_result_count,
    )


def _evaluate_group_changes(
    groups: DataFrame, statements: DataFrame, size: int
) -> DataFrame:
    conflicts = find_name_conflicts(groups, statements, size)
    evaluated = evaluate_changes(
        groups, statements.join(conflicts, "seq", "left_anti"), "row_id", ["name"], size
    )
    return union_all(
        [
            evaluated,
            statements.join(conflicts, "seq").withColumn("outcome", lit("name_taken")),
        ]
    )


def _union_entities(groups: DataFrame, students: DataFrame) -> DataFrame:
    return union_all(
        [
            groups.withColumn("entity", lit(GROUP)),
            students.withColumn("entity", lit(STUDENT)),
        ]
    )
