"""Jobs that sync PROD schemas with DEV, for all schema pairs or a single pair."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.definitions import find_definition_drift
from ledgerlens.operators.preflight import find_failing_creates
from ledgerlens.operators.sync import build_sync_plan, build_sync_steps
from ledgerlens.operators.sync_script import build_script_statements
from ledgerlens.session import task_count
from ledgerlens.sources.scratch import materialize
from ledgerlens.sources.store import StorageFormat, Store
from ledgerlens.sources.tables import read_table


def schema_sync_plan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pair_id: int | None = None,
) -> DataFrame:
    """Return the objects to create, alter and drop in PROD, in execution order.

    Objects are classified as MISSING, DIFFERENT or EXTRA_IN_PROD. Tables come first, parents before
    children, then indexes, packages, procedures and functions, and finally the drops. A pair with a foreign
    key cycle cannot be ordered and gets a single CRITICAL row identifying the cycle. The stored ``plan``
    also includes descriptions and DDL.
    """
    objects = read_table(spark, data_dir, "schema_objects", pair_id=pair_id)
    return (
        Store(spark, output)
        .publish("plan", build_sync_plan(build_sync_steps(objects)))
        .drop("details", "ddl")
    )


def schema_sync_script(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pair_id: int | None = None,
) -> DataFrame:
    """Write one SQL script per pair to the ``pair_id=<id>`` partition of ``scripts``, and return the statements.

    In addition to the plan's steps, each script adds the primary and unique keys missing from PROD, since
    new foreign keys may need them. Foreign keys that reference a table outside the export are emitted as
    comments. Also writes the ``plan`` and the numbered ``statements``.
    """
    objects = read_table(spark, data_dir, "schema_objects", pair_id=pair_id)
    steps = materialize(build_sync_steps(objects))
    with Store(spark, output).commit() as commit:
        commit.replace("plan", build_sync_plan(steps))
        statements = commit.replace(
            "statements",
            build_script_statements(steps, objects.select("pair_id").distinct()),
        )
        # Repartition so one task writes each pair's file. It streams the sorted rows without buffering them all.
        partitioned = statements.repartition(task_count(spark), "pair_id")
        ordered = partitioned.sortWithinPartitions("pair_id", "statement_no")
        commit.export(
            "scripts",
            ordered.select("pair_id", "statement"),
            StorageFormat("text", partition_by="pair_id"),
        )
    return statements


def schema_sync_preflight(
    spark: SparkSession, data_dir: str, pair_id: int | None = None
) -> DataFrame:
    """Find the sync plan's CREATE statements that would fail in PROD, with one row per object and ``reason``.

    A table fails with ``unresolved_reference`` if a foreign key points outside its DEV schema, or with
    ``absent_parent_key`` if the referenced key won't exist in PROD. An index fails with ``already_indexed``
    if its columns already have an index. A routine fails with ``unusable_source`` if its source is missing
    or NONEDITIONABLE. Indexes and tables that depend on a failing table, directly or transitively, are
    ``blocked``. No DDL is executed.
    """
    return find_failing_creates(
        read_table(spark, data_dir, "schema_objects", pair_id=pair_id)
    )


def schema_definition_drift(
    spark: SparkSession, data_dir: str, pair_id: int | None = None
) -> DataFrame:
    """Find drift that the sync plan misses in objects present in both DEV and PROD, with one row per ``aspect``.

    Tables are checked for ``extra_columns`` in PROD, column ``precision`` or scale, and ``keys``, ignoring
    constraint names. An ``index`` is compared by table, uniqueness and columns. All other objects are
    compared by ``source``, ignoring their own schema name.
    """
    return find_definition_drift(
        read_table(spark, data_dir, "schema_objects", pair_id=pair_id)
    )
