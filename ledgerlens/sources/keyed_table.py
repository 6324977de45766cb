"""A merge-on-read table that supports frequent small upserts without a full rewrite for each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerlens.operators.relational import (
    last_per_key,
    null_safe_semi_join,
    null_safe_anti_join,
)
from ledgerlens.sources.scratch import empty_table, materialize
from ledgerlens.sources.store import Commit, Store

TOMBSTONE_COLUMN = "_removed"
_VERSION_COLUMN = "_version"

# Pending upserts are merged on read. At this threshold they are compacted into the base table.
MAX_PENDING_UPSERTS = 16


class KeyedTable:
    """The table ``name`` in a store, with one row per key. Key comparisons are null-safe."""

    def __init__(self, store: Store, name: str, keys: Sequence[str], schema: str):
        self._store = store
        self._name = name
        self._pending = f"{name}_upserts"
        self._keys = list(keys)
        self._empty = empty_table(store.spark, schema)

    def read(self) -> DataFrame:
        base = self._store.read(self._name, self._empty)
        if self._pending in self._store:
            return self._merge(base, self._store.read(self._pending))
        return base

    def upsert(self, commit: Commit, df: DataFrame) -> None:
        """Upsert ``df``, at most once per commit. A row with ``TOMBSTONE_COLUMN`` set to true deletes its key."""
        if TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(TOMBSTONE_COLUMN, lit(False))
        typed_columns = (
            col(field.name).cast(field.dataType) for field in self._empty.schema
        )
        upserts = df.select(
            *typed_columns, TOMBSTONE_COLUMN, lit(commit.version).alias(_VERSION_COLUMN)
        )
        if self._name not in self._store:
            commit.replace(self._name, self._present(upserts))
        elif (
            self._pending in self._store
            and len(self._store.folders(self._pending)) >= MAX_PENDING_UPSERTS
        ):
            commit.replace(self._name, self._merge(self.read(), materialize(upserts)))
            commit.drop(self._pending)
        else:
            commit.append(self._pending, upserts)

    def add(self, commit: Commit, increments: DataFrame) -> None:
        """Add ``increments``, one row per key, to the stored totals."""
        self.upsert(commit, self.plus(increments))

    def plus(self, increments: DataFrame) -> DataFrame:
        """Return the updated totals for the keys in ``increments`` without committing them. New keys start at 0."""
        if self._name not in self._store:
            return increments
        increments = materialize(increments)
        totals = (
            F.sum(name).alias(name)
            for name in self._empty.columns
            if name not in self._keys
        )
        return (
            increments.unionByName(
                null_safe_semi_join(self.read(), increments, self._keys)
            )
            .groupBy(*self._keys)
            .agg(*totals)
        )

    def _merge(self, base: DataFrame, upserts: DataFrame) -> DataFrame:
        latest = last_per_key(upserts, self._keys, [_VERSION_COLUMN])
        return null_safe_anti_join(base, upserts, self._keys).unionByName(
            self._present(latest)
        )

    def _present(self, upserts: DataFrame) -> DataFrame:
        return upserts.filter(~col(TOMBSTONE_COLUMN)).select(*self._empty.columns)
