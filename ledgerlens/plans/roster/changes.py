"""Jobs that apply pending DML statements to the roster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlens.maintenance.roster import (
    apply_roster_changes,
    extend_audit_trail,
    get_max_ids,
)
from ledgerlens.maintenance.students import (
    AUDIT,
    OUTCOMES,
    apply_student_changes,
    read_corrections,
)
from ledgerlens.operators.constraints import (
    STUDENT,
    classify_cascade_deletes,
    is_entity,
)
from ledgerlens.operators.history import AUDIT_COLUMNS
from ledgerlens.operators.roster import (
    select_groups,
    update_group_counters,
    select_students,
)
from ledgerlens.operators.timelines import number_rows
from ledgerlens.sources.parted_table import REVISION
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import (
    read_optional_table,
    read_table,
    read_tables,
    stream_table,
)
from ledgerlens.streaming.batches import run_available_now
from ledgerlens.streaming.roster import LiveTable

_INPUT_TABLES = ("roster_rows", "roster_changes")


def keyed_changes_apply(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply new student statements to the stored students in order, and return each statement's outcome.

    Each statement sees the effects of earlier ones. The outcome is ``inserted``, ``updated`` or ``deleted``
    on success, and ``already_exists``, ``not_found`` or ``error`` (unknown op, or INSERT without an id) on
    failure. Groups are ignored. Writes ``students`` and appends to ``outcomes``. When a statement arrives
    out of order, only that student's statements are reprocessed.
    """
    store = Store(spark, output)
    roster, changes = read_tables(spark, data_dir, *_INPUT_TABLES)
    apply_student_changes(store, select_students(roster), changes)
    return OUTCOMES.read(store).select("seq", "op", "row_id", "outcome")


def audit_log_capture(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stored_ids: bool = False,
) -> DataFrame:
    """Capture the before and after image of each student changed by new statements, and return the audit log.

    Failed statements are not logged, but no-op updates are. Writes ``students`` and appends to
    ``student_audit``, where record ids are immutable. Records invalidated by a late-arriving statement are
    listed in ``student_audit_revoked``, and their corrections get new ids. The result renumbers the
    unrevoked records by ``seq`` unless ``stored_ids`` is set. The two numberings differ only after a
    late-arriving statement.
    """
    store = Store(spark, output)
    roster, changes = read_tables(spark, data_dir, *_INPUT_TABLES)
    apply_student_changes(store, select_students(roster), changes, audited=True)
    audit_log = AUDIT.read(store).drop("row_id", "effective_at", REVISION)
    return (
        audit_log
        if stored_ids or store.version == 1
        else number_rows(audit_log, [], ["seq"], "audit_id")
    )


def statement_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statements whose outcome or before image was changed by a late arrival, with old and new values.

    ``data_dir`` is the output directory of ``keyed_changes_apply`` or ``audit_log_capture``. Downstream
    consumers of run number ``revision`` can use this to determine what to retract.
    """
    return read_corrections(Store(spark, data_dir))


def roster_changes_apply(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all new statements with id generation, id and name uniqueness, cascades, counters and auditing.

    The result is equivalent to running them sequentially in ``seq`` order. An INSERT without an id gets the
    next available one. A statement fails if its id is a duplicate (-20004) or not found, or if another group
    has the same name (-20005). Deleting a group cascades to its current students. A student joining or
    leaving an existing group increments or decrements its ``c_val``, and decrements are floored at 0.

    Writes ``roster_rows`` and appends to ``failed_changes`` and ``roster_audit``. The audit log extends the
    input log, if any, and includes cascaded deletes and counter updates. Generated ids are never reused.
    When a statement arrives out of order, later statements are rolled back and replayed after it, and the
    log is rewritten from that point. For an append-only log, see ``roster_audit_trail``.
    """
    store = Store(spark, output)
    roster, changes = read_tables(spark, data_dir, *_INPUT_TABLES)
    apply_roster_changes(
        store,
        roster,
        read_optional_table(spark, data_dir, "roster_audit"),
        changes,
        get_max_ids(roster, changes),
    )
    return store.read("roster_rows")


def roster_audit_trail(
    spark: SparkSession, data_dir: str, output: str | None = None, instalments: int = 3
) -> DataFrame:
    """Apply new statements while maintaining a continuous, append-only audit log, and return the full log.

    Uses the same rules and tables as ``roster_changes_apply``, but audit records are immutable, so late
    statements are applied on arrival. Generated ids are also greater than any id in the existing log, so
    two rows never share a history. The work is committed in ``instalments`` batches, and an interruption
    loses only the batch in progress.
    """
    store = Store(spark, output)
    roster, changes = read_tables(spark, data_dir, *_INPUT_TABLES)
    extend_audit_trail(
        store,
        roster,
        read_optional_table(spark, data_dir, "roster_audit"),
        changes,
        instalments,
    )
    return store.read("roster_audit").select(*AUDIT_COLUMNS)


def group_counters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each group's stored student count before and after all student statements. Writes ``groups``."""
    roster, changes = read_tables(spark, data_dir, *_INPUT_TABLES)
    stored = Store(spark, output).publish(
        "groups", update_group_counters(roster, changes)
    )
    before = select_groups(roster).select(
        col("row_id").alias("group_id"), col("c_val").alias("c_val_before")
    )
    after = stored.select(
        col("row_id").alias("group_id"), col("c_val").alias("c_val_after")
    )
    return before.join(after, "group_id")


def cascade_delete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply group deletes and cascade them to students. Writes the remaining rows to ``roster_rows``.

    Returns every row labeled ``deleted``, ``cascaded`` or ``kept``. Students that were already orphaned are
    kept.
    """
    classified = classify_cascade_deletes(*read_tables(spark, data_dir, *_INPUT_TABLES))
    Store(spark, output).publish(
        "roster_rows", classified.filter(col("fate") == "kept").drop("fate")
    )
    return classified.select("entity", "row_id", "group_id", "fate")


def keyed_changes_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the stored ``students`` table from the change stream.

    Statements take effect in ``seq`` order, regardless of which file or run they arrive in.
    """
    initial = select_students(read_table(spark, data_dir, "roster_rows"))
    students = LiveTable(Store(spark, output), "students", "row_id", initial)
    changes = stream_table(spark, data_dir, "roster_changes", files_per_batch)
    run_available_now(students.follow(changes.filter(is_entity(STUDENT))))
    return students.read()
