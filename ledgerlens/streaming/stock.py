"""Incremental inventory aggregates over a stream of stock commands.

A retry may arrive at any time, so no watermark could safely evict an ``op_id`` from streaming state.
Instead, each micro-batch is deduplicated against the table that already records the commands.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when
from pyspark.sql.streaming import DataStreamWriter

from ledgerlens.maintenance.inventory import unseen
from ledgerlens.operators import stock
from ledgerlens.operators.timelines import number_rows
from ledgerlens.sources.keyed_table import KeyedTable
from ledgerlens.sources.scratch import materialize
from ledgerlens.sources.store import Commit, Store
from ledgerlens.streaming.batches import commit_each_batch


class TransferTotals:
    """Maintains ``transfer_history`` and ``movements``, the inbound and outbound totals per product and warehouse."""

    def __init__(self, store: Store):
        self._store = store
        schema = "product_id bigint, warehouse string, moved_in bigint, moved_out bigint, net_change bigint"
        self._movements = KeyedTable(store, "movements", stock.STOCK_KEY, schema)

    def follow(self, commands_df: DataFrame) -> DataStreamWriter:
        return commit_each_batch(
            commands_df.filter(stock.is_transfer()), self._store, self._record
        )

    def read(self) -> DataFrame:
        return self._movements.read()

    def _record(self, commands_df: DataFrame, commit: Commit) -> None:
        new_df = unseen(
            stock.get_distinct_transfers(commands_df), self._store, "transfer_history"
        )
        transfers_df = commit.append("transfer_history", new_df)
        self._movements.add(commit, stock.movements(transfers_df))


class LimitedSale:
    """Fulfills purchases from a fixed ``opening_stock``, appending results to ``outcomes`` and updating ``sales``."""

    def __init__(self, store: Store, inventory: DataFrame):
        """Set a new sale's opening stock from ``inventory``. A resumed sale keeps its original opening stock."""
        self._store = store
        schema = "product_id bigint, opening bigint, sold bigint, refused bigint"
        self._sales = KeyedTable(store, "sales", ["product_id"], schema)
        if "opening_stock" not in store:
            in_stock_df = inventory.filter(col("quantity") > 0)
            store.publish(
                "opening_stock",
                in_stock_df.groupBy("product_id").agg(
                    F.sum("quantity").alias("opening")
                ),
            )

    def follow(self, commands_df: DataFrame) -> DataStreamWriter:
        return commit_each_batch(
            commands_df.filter(stock.is_purchase()), self._store, self._sell
        )

    def read(self) -> DataFrame:
        return self._sales.read().withColumn("remaining", col("opening") - col("sold"))

    def _sell(self, commands_df: DataFrame, commit: Commit) -> None:
        requests_df = materialize(
            unseen(stock.get_distinct_purchases(commands_df), self._store, "outcomes")
        )
        product_state_df = materialize(
            requests_df.groupBy("product_id")
            .agg(count("*").alias("demand"))
            .join(self._store.read("opening_stock"), "product_id", "left")
            .join(self._sales.read().drop("opening"), "product_id", "left")
            .fillna(0)
        )
        num_fulfilled = least("demand", col("opening") - col("sold"))
        ranked_df = number_rows(requests_df, ["product_id"], stock.COMMAND_ORDER).join(
            product_state_df, "product_id"
        )
        outcome = when(col("place") <= num_fulfilled, stock.SOLD).otherwise(
            stock.OUT_OF_STOCK
        )
        commit.append(
            "outcomes", ranked_df.select(*requests_df.columns, outcome.alias("outcome"))
        )
        totals = {
            "sold": col("sold") + num_fulfilled,
            "refused": col("refused") + col("demand") - num_fulfilled,
        }
        self._sales.upsert(commit, product_state_df.withColumns(totals))
