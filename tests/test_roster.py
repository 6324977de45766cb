from datetime import datetime, timedelta
from random import Random

import pytest

from ledgerlens.errors import InvalidRequestError
from ledgerlens.operators import history
from ledgerlens.plans.roster.changes import (
    audit_log_capture,
    cascade_delete,
    group_counters,
    keyed_changes_apply,
    roster_audit_trail,
    roster_changes_apply,
    statement_corrections,
)
from ledgerlens.plans.roster.history import (
    audit_gap_check,
    roster_restore,
    roster_restore_by_offset,
)
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import read_table
from tests import models, odd_tables
from tests.support import (
    bag,
    counted_jobs,
    records,
    stopped_at_commit,
    write_tables,
)

NOON = datetime(2025, 7, 1, 12)


def statements(*changes):
    return [
        (seq, *change, "ann", NOON + timedelta(minutes=seq))
        for seq, change in enumerate(changes, 1)
    ]


def replay_roster_changes(data_dir, *entities, reserved_ids=()):
    changes = [
        change
        for change in records(data_dir, "roster_changes")
        if change.entity in entities
    ]
    roster = models.Roster(
        records(data_dir, "roster_rows"), records(data_dir, "roster_audit")
    )
    return roster.apply(changes, reserved_ids)


def assert_roster_matches_reference(spark, data_dir, output):
    model = replay_roster_changes(data_dir, "GROUP", "STUDENT")
    assert bag(roster_changes_apply(spark, data_dir, output)) == bag(
        (*key, *row) for key, row in model.rows.items()
    )
    store = Store(spark, output)
    assert bag(store.read("failed_changes").select("seq", "error_code")) == bag(
        model.failed
    )
    assert bag(store.read("roster_audit").select(*history.AUDIT_COLUMNS)) == bag(
        model.audit
    )


def test_batch_matches_reference_and_can_be_rolled_back_from_audit_log(
    spark, data_dir, output
):
    assert_roster_matches_reference(spark, data_dir, output)
    mid_june = datetime(2025, 6, 15, 12)
    assert bag(roster_restore(spark, output, time=mid_june)) == bag(
        roster_restore(spark, data_dir, time=mid_june)
    )
    gaps = (
        audit_gap_check(spark, path).drop("next_audit_id")
        for path in (output, data_dir)
    )
    assert bag(next(gaps)) == bag(next(gaps))


def test_reused_ids_and_names_match_reference_across_slices(
    spark, tables, tiny_slices, output
):
    low_cardinality_roster = odd_tables.generate_roster(
        Random(7), statements=300, groups=4, students=3, names=3
    )
    assert_roster_matches_reference(
        spark, tables(**low_cardinality_roster, roster_audit=[]), output
    )


def test_incremental_audit_trail_matches_reference_after_interruption(
    spark, odd_dir, output
):
    audited_ids = [
        (row.entity, key)
        for row in records(odd_dir, "roster_audit")
        for key in (row.old_id, row.new_id)
    ]
    with stopped_at_commit(2):
        roster_audit_trail(spark, odd_dir, output)
    model = replay_roster_changes(odd_dir, "GROUP", "STUDENT", reserved_ids=audited_ids)
    assert bag(roster_audit_trail(spark, odd_dir, output)) == bag(model.audit)
    assert Store(spark, output).version == 3


def test_small_batches_stay_within_spark_job_budget(spark, small_dir):
    with counted_jobs(spark) as jobs:
        roster_audit_trail(spark, small_dir, instalments=3)
    assert len(jobs) <= 122


@pytest.mark.parametrize(
    ("job", "options", "expected"),
    [
        (roster_changes_apply, {}, [(4, "late"), (3, "first"), (None, None)]),
        (
            roster_audit_trail,
            {"instalments": 1},
            [(3, "first"), (None, None), (4, "late")],
        ),
    ],
)
def test_generated_ids_are_unique_and_late_statements_are_applied(
    spark, tables, output, job, options, expected
):
    late_insert, first_insert, group_delete = statements(
        ("STUDENT", "INSERT", None, None, "late", None),
        ("STUDENT", "INSERT", None, 1, "first", None),
        ("GROUP", "DELETE", 1, None, None, None),
    )
    data_dir = tables(roster_rows=[(1, "GROUP"), (2, "STUDENT")])
    for statement in (first_insert, group_delete, late_insert):
        job(
            spark, write_tables(data_dir, roster_changes=[statement]), output, **options
        )
    audit_df = Store(spark, output).read("roster_audit").filter("entity = 'STUDENT'")
    assert (
        audit_df.orderBy("audit_id").select("new_id", "new_name").collect() == expected
    )


def test_interrupted_batch_commits_nothing_and_rerun_is_idempotent(
    spark, tables, output
):
    data_dir = tables(
        roster_rows=[],
        roster_changes=statements(
            ("GROUP", "INSERT", 1, None, "first", 30),
            ("STUDENT", "INSERT", None, 1, "Lev", None),
            ("GROUP", "INSERT", 2, None, "first", 0),
            ("GROUP", "DELETE", 1, None, None, None),
            ("GROUP", "INSERT", 1, None, "first", 30),
            ("GROUP", "INSERT", 1, None, "first", 30),
        ),
    )
    with stopped_at_commit():
        roster_changes_apply(spark, data_dir, output)
    assert "roster_audit" not in Store(spark, output)

    for _ in range(2):
        assert bag(roster_changes_apply(spark, data_dir, output)) == bag(
            [("GROUP", 1, None, "first", 30)]
        )
    store = Store(spark, output)
    assert bag(store.read("failed_changes").select("seq", "error_code")) == bag(
        [(3, -20005), (6, -20004)]
    )
    assert store.read("roster_audit").count() == 6


@pytest.mark.parametrize("job", [keyed_changes_apply, audit_log_capture])
@pytest.mark.parametrize("arrange", [sorted, list], ids=["in order", "interleaved"])
def test_incremental_batches_with_rerun_match_single_batch(
    spark, tables, tmp_path, job, arrange
):
    roster = odd_tables.generate_roster(Random(3), statements=80)
    full_dir = tables(**roster)
    first_half_dir = tables(
        roster_rows=roster["roster_rows"],
        roster_changes=arrange(roster["roster_changes"])[:40],
    )
    batch_output = str(tmp_path / "at_once")
    incremental_output = str(tmp_path / "in_steps")

    job(spark, first_half_dir, incremental_output)
    job(spark, full_dir, incremental_output)
    assert bag(job(spark, full_dir, incremental_output)) == bag(
        job(spark, full_dir, batch_output)
    )
    assert bag(Store(spark, incremental_output).read("students")) == bag(
        Store(spark, batch_output).read("students")
    )


def test_corrections_pair_each_superseded_outcome_with_current_outcome(
    spark, tables, output
):
    def apply_and_get_corrections(seq, op):
        statement = seq, "STUDENT", op, 1, None, f"name {seq}", None, "ann", NOON
        keyed_changes_apply(
            spark,
            tables(roster_rows=[(1, "STUDENT", 5, "Lev")], roster_changes=[statement]),
            output,
        )
        return bag(statement_corrections(spark, output))

    assert not apply_and_get_corrections(30, "UPDATE")
    first = (1, "updated", 5, "Lev")
    second = (2, "not_found", None, None)
    assert apply_and_get_corrections(10, "DELETE") == bag(
        [(30, "UPDATE", 1, "not_found", None, None, *first)]
    )
    current = 30, "UPDATE", 1, "updated", None, "name 20"
    assert apply_and_get_corrections(20, "INSERT") == bag(
        [(*current, *first), (*current, *second)]
    )


def test_group_counters_match_reference(spark, data_dir):
    expected_rows = replay_roster_changes(data_dir, "STUDENT").rows
    groups = [row for row in records(data_dir, "roster_rows") if row.entity == "GROUP"]
    assert bag(group_counters(spark, data_dir)) == bag(
        (group.row_id, group.c_val, expected_rows["GROUP", group.row_id][2])
        for group in groups
    )


def test_counter_is_floored_at_each_step(spark, tables):
    groups = [
        (1, "GROUP", None, "a", 0),
        (2, "GROUP", None, "b", -5),
        (3, "GROUP", None, "c", None),
    ]
    data_dir = tables(
        roster_rows=[*groups, (1, "STUDENT", 1)],
        roster_changes=statements(
            ("STUDENT", "UPDATE", 1, 2, None, None),
            ("STUDENT", "INSERT", None, 1, None, None),
        ),
    )
    assert bag(group_counters(spark, data_dir)) == bag(
        [(1, 0, 1), (2, -5, -4), (3, None, None)]
    )


def test_cascade_delete_writes_remaining_rows_and_keeps_existing_orphans(
    spark, tables, output
):
    data_dir = tables(
        roster_rows=[(1, "GROUP"), (1, "STUDENT", 1), (2, "STUDENT", 9)],
        roster_changes=statements(
            ("GROUP", "DELETE", 1, None, None, None),
            ("GROUP", "DELETE", 9, None, None, None),
        ),
    )
    cascade_delete(spark, data_dir, output)
    assert bag(Store(spark, output).read("roster_rows")) == bag(
        [(2, "STUDENT", 9, None, None)]
    )


def test_restore_keeps_change_at_target_time_and_reverts_id_change(spark, tables):
    data_dir = tables(
        roster_rows=[(2, "STUDENT", 7, "late")],
        roster_audit=[
            (
                1,
                "STUDENT",
                "UPDATE",
                NOON,
                "ann",
                1,
                7,
                "early",
                None,
                1,
                7,
                "noon",
                None,
            ),
            (
                2,
                "STUDENT",
                "UPDATE",
                NOON + timedelta(minutes=2),
                "ann",
                1,
                7,
                "noon",
                None,
                2,
                7,
                "late",
                None,
            ),
        ],
    )
    restored_df = roster_restore(spark, data_dir, offset=timedelta(minutes=2))
    assert bag(restored_df) == bag([("STUDENT", 1, 7, "noon", None)])
    assert bag(
        history.restore(restored_df, read_table(spark, data_dir, "roster_audit"), NOON)
    ) == bag(restored_df)


@pytest.mark.parametrize(
    ("job", "arguments", "code"),
    [
        (roster_restore, {"time": NOON, "offset": timedelta(0)}, -20006),
        (roster_restore, {}, -20007),
        (roster_restore_by_offset, {"time": NOON}, -20006),
    ],
)
def test_restore_requires_exactly_one_target(spark, small_dir, job, arguments, code):
    with pytest.raises(InvalidRequestError) as exc_info:
        job(spark, small_dir, **arguments)
    assert exc_info.value.code == code
