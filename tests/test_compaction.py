"""Test that compaction reduces the folder count without changing stored rows or job results."""

from datetime import datetime, timedelta

from pyspark.sql.functions import col

from ledgerlens.plans import get_reference_sql
from ledgerlens.plans.loading.upkeep import compact_output
from ledgerlens.plans.stock.inventory import stock_transfers
from ledgerlens.plans.traffic.rate_limits import fixed_window_limit_stream
from ledgerlens.sources.store import Store
from ledgerlens.streaming import batches
from tests.support import assert_matches_sql, bag, stopped_at_commit, write_in_parts


def test_compaction_limits_folder_size_and_preserves_partitions_and_ranges(
    spark, output
):
    store = Store(spark, output)
    store.publish("replaced", spark.range(3))
    for start in range(0, 50, 10):
        with store.commit() as commit:
            commit.append("log", spark.range(start, start + 10), ["id"])
            commit.append(
                "parted", spark.range(start, start + 10), ["id"], part=col("id") % 2 - 1
            )
    with stopped_at_commit():
        compact_output(spark, output, folder_rows=25)

    folder_counts_df = compact_output(spark, output, folder_rows=25)
    assert bag(folder_counts_df) == bag(
        [("log", 5, 3), ("parted", 10, 2), ("replaced", 1, 1)]
    )
    compacted_store = Store(spark, output)
    assert all(
        bag(compacted_store.read(name)) == bag(store.read(name)) for name in store
    )
    assert bag(
        compacted_store.read("log", only=lambda folder: folder.overlaps("id", 25, 25))
    ) == bag(zip(range(20, 40)))
    assert bag(
        compacted_store.read("parted", only=lambda folder: folder.part == -1)
    ) == bag(zip(range(0, 50, 2)))
    compact_output(spark, output, folder_rows=25)
    assert Store(spark, output).version == compacted_store.version


def test_stream_compacts_output_to_one_folder_per_hour(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 2)
    timestamps = [
        datetime(2025, 6, 1) + timedelta(minutes=i // 5 * 10, seconds=i % 5)
        for i in range(60)
    ]
    requests = [
        (request_id, "ann", timestamp, timestamp)
        for request_id, timestamp in enumerate(timestamps)
    ]
    data_dir = write_in_parts(tmp_path / "input", "api_requests", requests, 4)
    decisions_df = fixed_window_limit_stream(spark, data_dir, output, files_per_batch=1)
    assert_matches_sql(
        decisions_df, get_reference_sql(fixed_window_limit_stream), data_dir
    )
    *compacted_folders, _ = Store(spark, output).contents("verdicts").values()
    assert (
        len(compacted_folders)
        == len({folder.part for folder in compacted_folders})
        == 2
    )
