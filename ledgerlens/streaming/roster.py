"""Incremental maintenance of roster tables from streams of change statements and audit records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from ledgerlens.operators.changes import apply_changes, evaluate_changes, took_effect
from ledgerlens.operators.constraints import ROW_KEY
from ledgerlens.operators.history import get_latest_images, merge_images
from ledgerlens.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from ledgerlens.sources.scratch import materialize
from ledgerlens.sources.store import Commit, Store
from ledgerlens.streaming.batches import commit_each_batch


class LiveTable:
    """A keyed table that reflects all change statements received so far, applied in ``seq`` order.

    Batches may arrive out of order. The initial snapshot and all ``statements`` are retained, so a key
    that receives an out-of-order statement is rebuilt by replaying its full history.
    """

    def __init__(self, store: Store, name: str, key: str, initial: DataFrame):
        """Seed a new table with ``initial``. An existing table resumes from its stored state."""
        self._store = store
        self._key = key
        self._values = [column for column in initial.columns if column != key]
        self._table = KeyedTable(store, name, [key], initial.schema.toDDL())
        self._initial = f"{name}_initial"
        if name not in store:
            with store.commit() as commit:
                commit.replace_all({name: initial, self._initial: initial})

    def follow(self, changes_df: DataFrame) -> DataStreamWriter:
        return commit_each_batch(
            changes_df.filter(col(self._key).isNotNull()), self._store, self._apply
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _apply(self, batch_df: DataFrame, commit: Commit) -> None:
        key = self._key
        changes_df = commit.append("statements", batch_df)
        min_seq, max_seq = changes_df.agg(F.min("seq"), F.max("seq")).first()
        if max_seq is None:
            return
        affected_keys_df = changes_df.select(key).distinct()
        before_df = self._table.read().join(affected_keys_df, key, "left_semi")
        last_applied_seq = self._store.properties.get("last_seq", min_seq - 1)
        if min_seq <= last_applied_seq:
            replay_keys_df = (
                changes_df.filter(col("seq") <= last_applied_seq).select(key).distinct()
            )
            initial_df = self._store.read(self._initial).join(
                replay_keys_df, key, "left_semi"
            )
            before_df = materialize(
                before_df.join(replay_keys_df, key, "left_anti").unionByName(initial_df)
            )
            history_df = self._store.read("statements").join(
                replay_keys_df, key, "left_semi"
            )
            changes_df = materialize(
                changes_df.unionByName(history_df).dropDuplicates(["seq"])
            )
        after_df = apply_changes(
            before_df,
            evaluate_changes(before_df, changes_df, key, self._values).filter(
                took_effect()
            ),
            key,
        )
        upserts_df = affected_keys_df.join(
            after_df.withColumn(TOMBSTONE_COLUMN, lit(False)), key, "left"
        ).fillna({TOMBSTONE_COLUMN: True})
        self._table.upsert(commit, upserts_df)
        commit.properties["last_seq"] = max(max_seq, last_applied_seq)


class Replica:
    """Maintains the ``replica`` table, which holds the latest image of each row in the audit log.

    Deleted rows are retained as tombstones so that an older, late-arriving record can't restore them.
    """

    _SCHEMA = """
        entity string, row_id bigint, deleted boolean, group_id bigint, name string, c_val bigint,
        last_audit_id bigint, change_count bigint, changed_at timestamp_ntz"""

    def __init__(self, store: Store):
        self._store = store
        self._table = KeyedTable(store, "replica", ROW_KEY, self._SCHEMA)

    def follow(self, audit_df: DataFrame) -> DataStreamWriter:
        return commit_each_batch(audit_df, self._store, self._merge)

    def read(self) -> DataFrame:
        return self._table.read().drop("changed_at")

    def _merge(self, audit_df: DataFrame, commit: Commit) -> None:
        images_df = get_latest_images(audit_df)
        if "replica" in self._store:
            images_df = materialize(images_df)
            images_df = merge_images(
                self._table.read()
                .join(images_df, ROW_KEY, "left_semi")
                .unionByName(images_df)
            )
        self._table.upsert(commit, images_df)
