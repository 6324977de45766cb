"""Maintenance for the output directories of recurring jobs."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.compaction import TARGET_FOLDER_ROWS, compact, plan_compactions
from ledgerlens.sources.store import Store


def compact_output(
    spark: SparkSession, data_dir: str, folder_rows: int = TARGET_FOLDER_ROWS
) -> DataFrame:
    """Compact the small folders appended by a job's runs, and return each table's folder count before and after.

    ``data_dir`` is that job's output directory. Run this between runs of the job. Compaction doesn't affect
    the data or later runs, and an interrupted compaction has no effect. Streaming jobs that maintain a store
    compact it automatically.
    """
    store = Store(spark, data_dir)
    counts_before = {name: len(store.contents(name)) for name in store}
    if plan_compactions(store, folder_rows):
        with store.commit() as commit:
            compact(commit, folder_rows)
    counts = [
        (name, folders_before, len(store.contents(name)))
        for name, folders_before in counts_before.items()
    ]
    return spark.createDataFrame(
        counts, "table_name string, folders_before int, folders_after int"
    )
