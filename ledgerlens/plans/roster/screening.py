"""Read-only validation of the roster and its pending statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlens.operators import constraints
from ledgerlens.operators.changes import INSERT, is_op
from ledgerlens.operators.constraints import GROUP, is_entity
from ledgerlens.operators.counters import compute_counter_drift
from ledgerlens.operators.roster import select_groups, select_students
from ledgerlens.sources.tables import read_table, read_tables

_INPUTS = ("roster_rows", "roster_changes")


def assign_insert_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id assigned to each insert: its explicit id, or the next value in its entity's sequence."""
    inserts = constraints.assign_missing_ids(
        *read_tables(spark, data_dir, *_INPUTS)
    ).filter(is_op(INSERT))
    return inserts.select(
        "seq", "entity", col("row_id").alias("assigned_id"), "is_generated"
    )


def check_unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check inserts for ids that conflict with the roster or an earlier insert.

    The check runs before any changes are applied, so ids deleted in the same batch still count as in use.
    """
    return constraints.find_id_conflicts(*read_tables(spark, data_dir, *_INPUTS))


def check_unique_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check group inserts and renames for names that another group already uses or requested earlier.

    The check runs before any changes are applied, so the old names of renamed or deleted groups still count
    as in use. Null names never conflict.
    """
    roster, changes = read_tables(spark, data_dir, *_INPUTS)
    return constraints.find_unique_conflicts(
        select_groups(roster), changes.filter(is_entity(GROUP)), "name"
    )


def group_counter_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drift between each group's stored counter and its actual student count."""
    roster = read_table(spark, data_dir, "roster_rows")
    return compute_counter_drift(select_groups(roster), select_students(roster))
