from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql.functions import col, raise_error

from ledgerlens.session import run_concurrently
from ledgerlens.sources import keyed_table
from ledgerlens.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from ledgerlens.sources.scratch import materialize, new_scratch_path, scratch_area
from ledgerlens.sources.store import Store
from tests.support import bag


def test_steps_run_concurrently_and_share_scratch_area(spark):
    barrier = Barrier(2, timeout=30)

    def run_step(label):
        barrier.wait()
        return Path(new_scratch_path(spark, label))

    with scratch_area(spark):
        first_path, second_path = run_concurrently(
            spark, lambda: run_step("first"), lambda: run_step("second")
        )
        assert (
            first_path.parent
            == second_path.parent
            == Path(new_scratch_path(spark, "own")).parent
        )
    assert first_path.name.startswith("first") and second_path.name.startswith("second")
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_multi_table_commit_is_atomic(spark, output):
    with Store(spark, output).commit(run=1) as commit:
        commit.replace("state", spark.range(1))
        commit.append("log", spark.range(1))

    with pytest.raises(Exception, match="broken"), Store(spark, output).commit(
        run=2
    ) as commit:
        commit.append("log", spark.range(5))
        commit.replace(
            "state",
            spark.range(1).select(raise_error("broken").cast("int").alias("id")),
        )

    store = Store(spark, output)
    assert (
        store.properties["run"],
        store.read("state").count(),
        store.read("log").count(),
    ) == (1, 1, 1)


def test_append_and_replace_preserve_snapshot_isolation(spark, output):
    store = Store(spark, output)
    snapshot_df = store.publish("rows", spark.range(1))
    with store.commit() as commit:
        assert commit.append("rows", spark.range(2)).count() == 2
    assert store.read("rows").count() == 3
    store.publish("rows", spark.range(0))
    assert (store.read("rows").count(), snapshot_df.count()) == (0, 1)
    assert spark.read.parquet(*store.obsolete_folders("rows")).count() == 3


def test_concurrent_writer_is_rejected(spark, output):
    first_writer = Store(spark, output)
    second_writer = Store(spark, output)
    first_writer.publish("rows", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.publish("rows", spark.range(2))
    assert Store(spark, output).read("rows").count() == 1


def test_reading_unknown_table_raises(spark, output):
    with pytest.raises(LookupError):
        Store(spark, output).read("rows")


def test_keyed_table_reads_are_consistent_across_compaction(spark, output, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_PENDING_UPSERTS", 2)
    store = Store(spark, output)
    table, expected = KeyedTable(store, "table", ["key"], "key string, value int"), {}
    for batch in [
        {"a": 1, None: 2},
        {None: 3, "a": None},
        {"a": 4, "b": 5},
        {None: None},
        {"b": 6},
    ]:
        batch_df = spark.createDataFrame(batch.items(), "key string, value int")
        with store.commit() as commit:
            table.upsert(
                commit, batch_df.withColumn(TOMBSTONE_COLUMN, col("value").isNull())
            )
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert bag(table.read()) == bag(expected.items())
    assert len(store.folders("table_upserts")) == 1


def test_scratch_area_uses_checkpoint_dir_and_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_area(spark):
        scratch_dir = Path(new_scratch_path(spark, "probe")).parent
        materialize(spark.range(3))
        assert scratch_dir.exists() and scratch_dir.parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_dir.exists() and outer_df.count() == 3
