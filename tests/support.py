"""Helpers for writing small input tables and comparing results."""

import os
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import unquote, urlparse
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlens.schemas import TABLE_SCHEMAS
from ledgerlens.sources.files import Folder

_ACTIONS = ("collect", "count", "isEmpty")


def write_tables(data_dir, **tables) -> str:
    """Append each table's tuples as one Parquet file. Streaming reads see a table's files in write order."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_index = len(list(table_dir.iterdir()))
        file = table_dir / f"part-{part_index:04d}.parquet"
        pq.write_table(
            pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            ),
            file,
        )
        os.utime(file, (1_700_000_000 + part_index,) * 2)
    return str(data_dir)


def write_in_parts(data_dir, name, rows, parts) -> str:
    rows_per_file = -(-len(rows) // parts)
    for start in range(0, len(rows), rows_per_file):
        write_tables(data_dir, **{name: rows[start : start + rows_per_file]})
    return str(data_dir)


def records(data_dir, name) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def bag(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset of plain tuples."""
    return Counter(
        map(_to_nested_tuples, rows.collect() if hasattr(rows, "collect") else rows)
    )


def collect_column(df, name) -> list:
    """Collect the values of one column, ordered by ``place``."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row.place)]


def assert_matches_sql(df, sql, data_dir):
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        expected = connection.sql(sql)
        assert df.columns == list(expected.columns)
        assert bag(df) == bag(expected.fetchall())


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans():
    """Capture the physical plan of every DataFrame written in the block, including scratch tables."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(physical_plan(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", capture_plan):
        yield plans


@contextmanager
def counted_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


@contextmanager
def stored_rows_read(output):
    """Count rows per table in the pre-existing files under ``output`` that the block's queries scan."""
    existing_files = {*Path(output).rglob("*.parquet")}
    scanned_files = set()
    counts = Counter()

    def track_input_files(action, df_arg_index):
        def wrapper(*args):
            scanned_files.update(
                Path(unquote(urlparse(file).path))
                for file in args[df_arg_index].inputFiles()
            )
            return action(*args)

        return wrapper

    with (
        patch.object(
            DataFrameWriter, "__init__", track_input_files(DataFrameWriter.__init__, 1)
        ),
        patch.multiple(
            DataFrame,
            **{
                name: track_input_files(getattr(DataFrame, name), 0)
                for name in _ACTIONS
            },
        ),
    ):
        yield counts
    for file in existing_files & scanned_files:
        counts[file.relative_to(output).parts[0]] += pq.read_metadata(file).num_rows


@contextmanager
def stopped_at_commit(number=1, after_publishing=False):
    """Simulate a process crash at the nth commit and assert that the block fails there."""
    original_publish, calls = Folder.publish_text, []

    def publish_or_fail(folder, name, text):
        calls.append(name)
        if len(calls) < number or after_publishing:
            original_publish(folder, name, text)
        if len(calls) == number:
            raise InterruptedError("stopped by the test")

    with patch.object(Folder, "publish_text", publish_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def _to_nested_tuples(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, dict):
        return _to_nested_tuples(list(value.values()))
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, list | tuple)
        else value
    )
