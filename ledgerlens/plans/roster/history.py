"""Roster history and point-in-time restore from the audit log. These jobs never write to the log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlens.operators import history
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import read_table, stream_table
from ledgerlens.streaming.batches import run_available_now
from ledgerlens.streaming.roster import Replica


def roster_restore(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    time: datetime | None = None,
    offset: timedelta | None = None,
    clock: datetime | None = None,
) -> DataFrame:
    """Write ``roster_rows`` as of ``time`` or ``clock - offset``. Pass exactly one of ``time`` and ``offset``.

    Every audit record strictly after the restore point is rolled back. Cascades, counter updates and
    uniqueness checks are not triggered, because the log already contains their effects. ``clock`` defaults
    to the timestamp of the latest audit record.
    """
    roster = read_table(spark, data_dir, "roster_rows")
    audit_log = _read_audit_log(spark, data_dir)
    restore_point = history.resolve_restore_point(audit_log, time, offset, clock)
    with Store(spark, output).commit(restored_to=restore_point.isoformat()) as commit:
        return commit.replace(
            "roster_rows", history.restore(roster, audit_log, restore_point)
        )


def roster_restore_to_timestamp(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    time: datetime = datetime(2025, 6, 15, 12),
) -> DataFrame:
    """Restore groups and students to a point in time, and return the restored roster."""
    return roster_restore(spark, data_dir, output, time=time)


def roster_restore_by_offset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    offset: timedelta | None = timedelta(minutes=2),
    clock: datetime | None = None,
    time: datetime | None = None,
) -> DataFrame:
    """Roll back groups and students by an offset, and return only the changed rows.

    Each row is labeled ``removed``, ``reinserted`` or ``reverted``. The full restored roster is written to
    ``roster_rows``.
    """
    roster = read_table(spark, data_dir, "roster_rows")
    audit_log = _read_audit_log(spark, data_dir)
    restore_point = history.resolve_restore_point(audit_log, time, offset, clock)
    roster_restore(spark, data_dir, output, time=restore_point)
    return history.get_restore_changes(roster, audit_log, restore_point)


def roster_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged row version with its validity interval, for point-in-time queries."""
    return history.build_row_versions(_read_audit_log(spark, data_dir))


def audit_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row changes missing from the audit log, which would make a restore unreliable."""
    return history.find_audit_gaps(
        read_table(spark, data_dir, "roster_rows"), _read_audit_log(spark, data_dir)
    )


def roster_replica_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a replica of the changed rows from the audit stream. Records may arrive out of order."""
    replica = Replica(Store(spark, output))
    run_available_now(
        replica.follow(stream_table(spark, data_dir, "roster_audit", files_per_batch))
    )
    return replica.read()


def _read_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the audit log, using ``effective_at`` as the timestamp if a job in this package wrote it."""
    store = Store(spark, data_dir)
    if "roster_audit" in store:
        return store.read("roster_audit").withColumn(
            "operation_timestamp", col("effective_at")
        )
    return read_table(spark, data_dir, "roster_audit")
