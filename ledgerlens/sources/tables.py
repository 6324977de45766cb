"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a single file or a directory.

For batch reads, ``data_dir`` may also be another job's output directory containing tables with the same names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlens.schemas import TABLE_SCHEMAS
from ledgerlens.sources.files import Folder
from ledgerlens.sources.scratch import empty_table
from ledgerlens.sources.store import Store


def read_table(
    spark: SparkSession, data_dir: str, name: str, **filters: object
) -> DataFrame:
    """Read a table and apply column equality filters. Filters with a value of None are ignored."""
    store = Store(spark, data_dir)
    paths = store.folders(name) if name in store else [f"{data_dir}/{name}.parquet"]
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(*paths)
    for column, value in filters.items():
        if value is not None:
            df = df.filter(col(column) == value)
    return df


def list_existing_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the names of the known tables that exist in ``data_dir``."""
    store = Store(spark, data_dir)
    file_names = Folder(spark, data_dir).names()
    return [
        name
        for name in TABLE_SCHEMAS
        if name in store or f"{name}.parquet" in file_names
    ]


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame with its schema if it doesn't exist."""
    if name in list_existing_tables(spark, data_dir):
        return read_table(spark, data_dir, name)
    return empty_table(spark, TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, oldest file first. By default, a micro-batch includes all new files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a direct path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
