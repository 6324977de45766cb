"""Maintain a stored roster of groups and students from a statement log, enforcing all roster constraints.

The first run on a store starts from the ``initial`` rows, and later runs from the stored state. Statements
are stored too, so a run processes exactly those with a new ``seq``. Only the rows that a batch
can affect are shuffled, and only the roster partitions that it changes are rewritten.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from ledgerlens.operators.constraints import (
    GROUP,
    ROW_KEY,
    STUDENT,
    assign_ids_after,
    is_entity,
)
from ledgerlens.operators.history import (
    AUDIT_COLUMNS,
    LOG_MARKS,
    ROSTER_COLUMNS,
    number_audit_records,
    explode_row_images,
)
from ledgerlens.operators.relational import (
    split_into_equal_ranges,
    first_per_key,
    last_per_key,
    union_all,
)
from ledgerlens.operators.roster import (
    apply_statements,
    audit_order,
    is_known_statement,
    select_relevant_rows,
)
from ledgerlens.session import run_concurrently
from ledgerlens.sources.parted_table import PartedTable
from ledgerlens.sources.scratch import (
    optimize_for_row_count,
    materialize_with_count,
    materialize_observed,
)
from ledgerlens.sources.store import Commit, Store

ROWS = PartedTable("roster_rows", ROW_KEY)
STATEMENTS = PartedTable("statements", marks=["seq"])
FAILED = PartedTable("failed_changes", marks=["seq"])
AUDIT = PartedTable("roster_audit", marks=["seq", *LOG_MARKS])

_ENTITIES = (GROUP, STUDENT)


def apply_roster_changes(
    store: Store,
    initial: DataFrame,
    initial_audit: DataFrame,
    changes: DataFrame,
    reserved_ids: dict[str, int],
    may_replay: bool = True,
) -> None:
    """Update ``roster_rows``, and append to ``roster_audit`` and ``failed_changes``.

    The audit log is seeded with ``initial_audit``. New ids are greater than each entity's ``reserved_ids`` and
    all previously assigned ids, as tracked by the ``sequences`` property. For a late-arriving statement,
    the roster is rolled back to its ``seq`` using the log's before images, and subsequent statements are
    replayed with their original ids. If ``may_replay`` is false, it is applied after them instead.
    """
    new_statements = STATEMENTS.unseen(
        store, changes.filter(is_known_statement()), "seq"
    )
    pending, batch_stats = materialize_observed(
        new_statements, size=count("*"), first=F.min("seq")
    )
    if not batch_stats["size"] and ROWS.name in store:
        return
    sequences = store.properties.get("sequences", reserved_ids)
    last_ids = {
        entity: max(sequences[entity], reserved_ids[entity]) for entity in _ENTITIES
    }
    with store.commit() as commit:
        statements = assign_ids_after(
            last_ids,
            optimize_for_row_count(pending, batch_stats["size"]),
            batch_stats["size"],
        )
        if ROWS.name not in store:
            _initialize_tables(commit, initial, initial_audit)
        elif may_replay and store.folders(
            STATEMENTS.name, lambda folder: folder.overlaps("seq", batch_stats["first"])
        ):
            statements = statements.unionByName(
                _roll_back(commit, batch_stats["first"])
            )
        _apply(commit, *_store_statements(commit, statements, last_ids))


def extend_audit_trail(
    store: Store,
    initial: DataFrame,
    initial_audit: DataFrame,
    changes: DataFrame,
    num_batches: int,
) -> None:
    """Apply changes in ``num_batches`` commits over equal ``seq`` ranges, keeping the audit log append-only."""
    reserved_ids = get_max_ids(initial, changes, explode_row_images(initial_audit))
    for batch in split_into_equal_ranges(changes, "seq", num_batches):
        apply_roster_changes(
            store, initial, initial_audit, batch, reserved_ids, may_replay=False
        )


def get_max_ids(*tables: DataFrame) -> dict[str, int]:
    """Return each entity's maximum ``row_id`` across the tables, or 0 if it has none."""
    ids = union_all(table.select(*ROW_KEY) for table in tables)
    return {
        entity: max_id or 0
        for entity, max_id in zip(_ENTITIES, ids.agg(*map(_max_id, _ENTITIES)).first())
    }


def _initialize_tables(
    commit: Commit, initial: DataFrame, initial_audit: DataFrame
) -> None:
    ordering_columns = lit(None).cast("bigint").alias("seq"), col(
        "operation_timestamp"
    ).alias("effective_at")
    run_concurrently(
        commit.spark,
        lambda: ROWS.append(commit, initial.select(*ROSTER_COLUMNS), initial.count()),
        lambda: commit.append(
            AUDIT.name,
            initial_audit.select(*AUDIT_COLUMNS, *ordering_columns),
            AUDIT.marks,
        ),
    )


def _roll_back(commit: Commit, from_seq: int) -> DataFrame:
    """Roll back and return the statements at or after ``from_seq``."""
    reverted_audit, statements, _ = (
        log.take_back(commit, "seq", from_seq) for log in (AUDIT, STATEMENTS, FAILED)
    )
    _upsert_row_images(
        commit,
        first_per_key(explode_row_images(reverted_audit), ROW_KEY, ["audit_id"]),
        "before",
    )
    return statements


def _store_statements(
    commit: Commit, statements: DataFrame, last_ids: dict[str, int]
) -> tuple[DataFrame, int]:
    """Append the statements and advance the id sequences. Return the stored statements and their count."""
    max_ids = (
        greatest(_max_id(entity), lit(last_ids[entity])).alias(entity)
        for entity in _ENTITIES
    )
    observation = Observation()
    observed = statements.observe(observation, count("*").alias("size"), *max_ids)
    stored = commit.append(STATEMENTS.name, observed, STATEMENTS.marks)
    commit.properties["sequences"] = {
        entity: observation.get[entity] for entity in _ENTITIES
    }
    return (
        optimize_for_row_count(stored, observation.get["size"]),
        observation.get["size"],
    )


def _apply(commit: Commit, statements: DataFrame, batch_size: int) -> None:
    rows, row_count = materialize_with_count(
        select_relevant_rows(ROWS.read(commit), statements)
    )
    result = apply_statements(rows, statements, batch_size + row_count)
    last_id, last_time = (commit.highest(AUDIT.name, column) for column in LOG_MARKS)
    audit_records = number_audit_records(
        result.audit, audit_order(), last_id, last_time, result.audit_size
    )
    stored_audit, _ = run_concurrently(
        commit.spark,
        lambda: AUDIT.append(
            commit, audit_records.select(*AUDIT.read(commit).columns), result.audit_size
        ),
        lambda: FAILED.append(commit, result.failed, batch_size),
    )
    _upsert_row_images(
        commit,
        last_per_key(
            explode_row_images(optimize_for_row_count(stored_audit, result.audit_size)),
            ROW_KEY,
            ["audit_id"],
        ),
        "after",
    )


def _upsert_row_images(commit: Commit, changed_rows: DataFrame, image_col: str) -> None:
    images, _ = materialize_with_count(changed_rows.select(*ROW_KEY, image_col))
    upserts = images.filter(col(image_col).isNotNull()).select(
        *ROW_KEY, f"{image_col}.*"
    )
    ROWS.replace_keys(commit, images.select(*ROW_KEY), upserts)


def _max_id(entity: str) -> Column:
    return F.max(when(is_entity(entity), col("row_id")))
