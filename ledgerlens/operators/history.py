"""Build and validate the audit log, and use it for point-in-time queries and restores.

A record affects the ids in its old and new row images. An id change is therefore treated as a delete of
one row and an insert of another, and ``operation_type`` is never needed.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    explode,
    greatest,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from ledgerlens.errors import ErrorCode, InvalidRequestError
from ledgerlens.functions.times import (
    EPOCH,
    MICROSECOND,
    timestamp_ntz_literal,
    units_since_epoch,
)
from ledgerlens.operators.changes import DELETE, INSERT, is_op
from ledgerlens.operators.constraints import ROW_KEY
from ledgerlens.operators.relational import SortOrder, first_per_key
from ledgerlens.operators.timelines import (
    Timelines,
    prefix_max,
    prefix_sum,
    previous_non_null,
)

IMAGE_COLUMNS = ["group_id", "name", "c_val"]
ROSTER_COLUMNS = [*ROW_KEY, *IMAGE_COLUMNS]
AUDIT_COLUMNS = [
    "audit_id",
    "entity",
    "operation_type",
    "operation_timestamp",
    "db_user",
    *(
        f"{side}_{column}"
        for side in ("old", "new")
        for column in ("id", *IMAGE_COLUMNS)
    ),
]
LOG_ORDER = ["operation_timestamp", "audit_id"]
# High-water mark columns needed to append to an existing log.
LOG_MARKS = ["audit_id", "effective_at"]


def audit_images(value_columns: Sequence[str]) -> list[Column]:
    """Return the column expressions that build an audit record from a validated, applied change."""
    return [
        col("seq"),
        col("op").alias("operation_type"),
        col("changed_at").alias("operation_timestamp"),
        col("db_user"),
        when(~is_op(INSERT), col("row_id")).alias("old_id"),
        *(col("old")[column].alias(f"old_{column}") for column in value_columns),
        when(~is_op(DELETE), col("row_id")).alias("new_id"),
        *(
            when(~is_op(DELETE), col(column)).alias(f"new_{column}")
            for column in value_columns
        ),
    ]


def number_audit_records(
    records: DataFrame,
    order: SortOrder,
    last_id: int | None,
    last_micros: int | None,
    max_rows: int,
) -> DataFrame:
    """Assign ``audit_id`` and ``effective_at``, continuing from the log's ``last_id`` and ``last_micros``.

    ``max_rows`` is an upper bound on the number of records. Statement timestamps don't always follow execution
    order, so ``effective_at`` is their running maximum. This lets a rollback by time preserve record order.
    """
    timestamp = col("operation_timestamp")
    high_water_mark = (
        timestamp
        if last_micros is None
        else timestamp_ntz_literal(EPOCH + last_micros * MICROSECOND)
    )
    timeline = Timelines.of(records, [], order, size=max_rows)
    return timeline.look_back(
        earlier=prefix_sum(lit(1)), latest=prefix_max(timestamp)
    ).rows.select(
        (col("earlier") + (last_id or 0) + 1).alias("audit_id"),
        *records.columns,
        greatest(timestamp, "latest", high_water_mark).alias("effective_at"),
    )


def explode_row_images(audit: DataFrame) -> DataFrame:
    """Return one row per audit record and affected id, with its ``before`` and ``after`` images (null if absent)."""
    ids = array("old_id", nullif("new_id", "old_id"))

    def build_image(side: str) -> Column:
        values = struct(
            *(col(f"{side}_{column}").alias(column) for column in IMAGE_COLUMNS)
        )
        return when(col(f"{side}_id") == col("row_id"), values)

    exploded = audit.withColumn("row_id", explode(ids)).filter(
        col("row_id").isNotNull()
    )
    return exploded.select(
        *ROW_KEY,
        *LOG_ORDER,
        build_image("old").alias("before"),
        build_image("new").alias("after"),
    )


def resolve_restore_point(
    audit: DataFrame,
    as_of: datetime | None,
    offset: timedelta | None,
    reference_time: datetime | None = None,
) -> datetime:
    """Return ``as_of``, or ``offset`` before ``reference_time``, which defaults to the log's latest timestamp."""
    if as_of is not None and offset is not None:
        raise InvalidRequestError(
            ErrorCode.TIME_AND_OFFSET_GIVEN, "give a time or an offset, not both"
        )
    if as_of is not None:
        return as_of
    if offset is None:
        raise InvalidRequestError(
            ErrorCode.NO_TIME_OR_OFFSET, "give a time or an offset"
        )
    return (
        reference_time or audit.agg(F.max("operation_timestamp")).first()[0] or EPOCH
    ) - offset


def restore(roster: DataFrame, audit: DataFrame, as_of: datetime) -> DataFrame:
    """Return the roster snapshot at ``as_of``, including changes made at exactly that time."""
    return (
        _get_current_and_past_images(roster, audit, as_of)
        .filter(col("then").isNotNull())
        .select(*ROW_KEY, "then.*")
    )


def get_restore_changes(
    roster: DataFrame, audit: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the rows that restoring to ``as_of`` removes, reinserts or reverts, with their restored values."""
    current, restored = col("now"), col("then")
    effect = (
        when(restored.isNull(), "removed")
        .when(current.isNull(), "reinserted")
        .otherwise("reverted")
    )
    changed = _get_current_and_past_images(roster, audit, as_of).filter(
        col("audit_id").isNotNull() & ~current.eqNullSafe(restored)
    )
    return changed.select(*ROW_KEY, effect.alias("effect"), "then.*")


def build_row_versions(audit: DataFrame) -> DataFrame:
    """Build SCD Type 2 row versions. Each new image is valid until the next audit record that affects its id."""
    versions = (
        _build_reverse_timelines(explode_row_images(audit))
        .look_back(valid_to=previous_non_null(col("operation_timestamp")))
        .rows
    )
    return versions.filter(col("after").isNotNull()).select(
        "audit_id",
        *ROW_KEY,
        "after.*",
        col("operation_timestamp").alias("valid_from"),
        "valid_to",
    )


def find_audit_gaps(roster: DataFrame, audit: DataFrame) -> DataFrame:
    """Find records whose after image differs from the next record's before image, or from the roster if none follows."""
    current_images = roster.select(
        *ROW_KEY,
        lit(None).cast("timestamp_ntz").alias("operation_timestamp"),
        lit(None).cast("bigint").alias("audit_id"),
        struct(*IMAGE_COLUMNS).alias("before"),
    )
    with_next = (
        _build_reverse_timelines(explode_row_images(audit))
        .including(current_images)
        .look_back(next=previous_non_null(struct("audit_id", "before")))
        .rows
    )
    gaps = with_next.filter(
        col("audit_id").isNotNull() & ~col("after").eqNullSafe(col("next.before"))
    )
    return gaps.select(
        *ROW_KEY, "audit_id", col("next.audit_id").alias("next_audit_id")
    )


def get_latest_images(audit: DataFrame) -> DataFrame:
    """Return each audited row's latest state, the id and timestamp of its latest record, and its change count."""
    images = explode_row_images(audit).select(
        *ROW_KEY,
        col("after").isNull().alias("deleted"),
        "after.*",
        col("audit_id").alias("last_audit_id"),
        col("operation_timestamp").alias("changed_at"),
        lit(1).alias("change_count"),
    )
    return merge_images(images)


def merge_images(images: DataFrame) -> DataFrame:
    """Merge the ``get_latest_images`` results for segments of a log into the result for the whole log."""
    state = struct("deleted", *IMAGE_COLUMNS, "last_audit_id", "changed_at")
    latest = max_by(state, struct("changed_at", "last_audit_id")).alias("latest")
    merged = images.groupBy(*ROW_KEY).agg(
        latest, F.sum("change_count").alias("change_count")
    )
    return merged.select(*ROW_KEY, "latest.*", "change_count")


def _build_reverse_timelines(images: DataFrame) -> Timelines:
    return Timelines.of(
        images,
        ROW_KEY,
        [-units_since_epoch("operation_timestamp"), bitwise_not("audit_id")],
    )


def _get_current_and_past_images(
    roster: DataFrame, audit: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each id's current image (``now``) and its image at ``as_of`` (``then``).

    Rolling back all later records is equivalent to taking the before image of the earliest one.
    """
    later_changes = explode_row_images(
        audit.filter(col("operation_timestamp") > timestamp_ntz_literal(as_of))
    ).drop("after")
    joined = roster.select(*ROW_KEY, struct(*IMAGE_COLUMNS).alias("now")).join(
        first_per_key(later_changes, ROW_KEY, LOG_ORDER), ROW_KEY, "full"
    )
    return joined.withColumn(
        "then", when(col("audit_id").isNull(), col("now")).otherwise(col("before"))
    )
