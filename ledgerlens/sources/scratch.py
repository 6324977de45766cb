"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table cuts the lineage of a plan, outlives any executor, and gives the optimizer true
sizes for the steps that follow.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ledgerlens.sources.files import OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Up to this row count, processing in a single task is faster than one shuffle.
SINGLE_TASK_ROWS = 20_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_scratch_area: ContextVar[str | None] = ContextVar("scratch_area", default=None)
_process_scratch_areas: dict[str, str] = {}


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors, valid until its ``scratch_area`` or the process exits."""
    return f"{_active_scratch_area.get() or _get_process_scratch_area(spark)}/{label}-{uuid4().hex}"


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .limit(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in fields))
    )


def materialize(
    rows: DataFrame, partition_by: str | None = None, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back using ``spark`` (by default, the DataFrame's session)."""
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_observed(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect the named aggregates during the write, avoiding a second pass."""
    observation = Observation()
    table = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return table, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count narrow rows. Small results are coalesced to one partition to avoid later shuffles."""
    table, metrics = materialize_observed(rows, count=F.count("*"))
    return optimize_for_row_count(table, metrics["count"]), metrics["count"]


def optimize_for_row_count(rows: DataFrame, count: int) -> DataFrame:
    """Mark ``rows`` as empty for the optimizer if ``count`` is 0, or coalesce them if they fit in one task."""
    return (
        rows.limit(0)
        if not count
        else rows.coalesce(1) if fits_one_task(count) else rows
    )


def fits_one_task(count: int | None) -> bool:
    return count is not None and count <= SINGLE_TASK_ROWS


@contextmanager
def scratch_area(spark: SparkSession) -> Iterator[None]:
    """Store the scratch tables created inside the block in a new folder, and delete it on exit."""
    folder = OwnedFolder(spark, _get_shared_folder(spark))
    token = _active_scratch_area.set(folder.path)
    try:
        yield
    finally:
        _active_scratch_area.reset(token)
        folder.remove()


class IterationScratch:
    """Scratch storage for iterative jobs in which each step's tables are read only by the next step.

    Inside a ``scratch_area`` they are deleted once that next step finishes. Otherwise they last until process exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._area = _active_scratch_area.get()
        self._previous = None

    @contextmanager
    def step(self) -> Iterator[None]:
        folder = OwnedFolder(
            self._spark, self._area or _get_process_scratch_area(self._spark)
        )
        token = _active_scratch_area.set(folder.path)
        try:
            yield
        finally:
            _active_scratch_area.reset(token)
        if self._area and self._previous:
            self._previous.remove()
        self._previous = folder


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write in the block instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@cache
def local_folder() -> TemporaryDirectory:
    """Return a local temporary directory that lasts until process exit. Only usable in local mode."""
    return TemporaryDirectory(prefix="ledgerlens-", ignore_cleanup_errors=True)


def _get_process_scratch_area(spark: SparkSession) -> str:
    shared_path = _get_shared_folder(spark)
    if shared_path not in _process_scratch_areas:
        folder = OwnedFolder(spark, shared_path)
        folder.remove_at_exit()
        _process_scratch_areas[shared_path] = folder.path
    return _process_scratch_areas[shared_path]


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Path(local_folder().name).as_uri()
