"""Maintain a stored inventory from stock commands.

Previously processed commands are identified by ``op_id``, so a run accepts either the full log
or only the new commands.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ledgerlens.operators import stock
from ledgerlens.operators.stock import STOCK_KEY
from ledgerlens.session import run_concurrently
from ledgerlens.sources.parted_table import PartedTable
from ledgerlens.sources.scratch import materialize, materialize_with_count
from ledgerlens.sources.store import Store

INVENTORY = PartedTable("inventory", STOCK_KEY)
COUNTS = PartedTable("counts", marks=["op_id"])
SKIPPED = PartedTable("skipped", marks=["op_id"])
TRANSFERS = PartedTable(
    "transfer_history", ["product_id"], marks=["requested_at", "op_id"]
)


def record_transfers(store: Store, commands: DataFrame) -> None:
    """Upsert ``inventory``, and append the new commands to ``counts``, ``transfer_history`` or ``skipped``.

    Each inventory row is a checkpoint to which new commands, including late-arriving ones, are applied.
    Only a late stock count requires reading history: that product's transfers since the count was taken.
    """
    batch_size = commands.count()
    log_batches = [
        (COUNTS, stock.counts(commands).distinct()),
        (TRANSFERS, stock.get_distinct_transfers(commands)),
        (SKIPPED, stock.get_incomplete_commands(commands)),
    ]
    with store.commit() as commit:
        append_tasks = (
            partial(log.append_unseen, commit, batch, "op_id", batch_size)
            for log, batch in log_batches
        )
        new_counts, new_transfers, _ = run_concurrently(store.spark, *append_tasks)
        if INVENTORY.name not in commit:
            INVENTORY.append(
                commit, stock.checkpoints(new_counts, new_transfers), batch_size
            )
            return
        keys = materialize(stock.get_affected_keys(new_counts, new_transfers))
        read_transfers_since = partial(TRANSFERS.near, store, since="requested_at")
        updated_checkpoints = stock.advance_checkpoints(
            INVENTORY.fetch(store, keys),
            new_counts,
            new_transfers,
            read_transfers_since,
        )
        INVENTORY.replace_keys(commit, keys, updated_checkpoints)


def merge_counts(store: Store, commands: DataFrame) -> None:
    """Upsert the latest stock counts in ``commands`` into ``inventory``, rewriting only the affected partitions."""
    batch, batch_size = materialize_with_count(
        stock.get_latest_counts(stock.counts(commands)).select(*STOCK_KEY, "quantity")
    )
    with store.commit() as commit:
        updates = batch.withColumn("merge_no", lit(commit.version))
        keys = batch.select(*STOCK_KEY)
        if INVENTORY.name not in commit:
            INVENTORY.append(
                commit,
                updates.withColumn("first_merge_no", col("merge_no")),
                batch_size,
            )
            return
        merged = updates.join(
            INVENTORY.fetch(store, keys).select(*STOCK_KEY, "first_merge_no"),
            STOCK_KEY,
            "left",
        )
        INVENTORY.replace_keys(
            commit, keys, merged.fillna({"first_merge_no": commit.version})
        )


def read_merge_outcomes(store: Store) -> DataFrame:
    """Return the inventory with each row's ``outcome`` in the latest merge: kept, inserted or replaced."""
    is_new = col("first_merge_no") == store.version
    is_merged = col("merge_no") == store.version
    outcome = when(is_new, "inserted").when(is_merged, "replaced").otherwise("kept")
    return INVENTORY.read(store).select(
        *STOCK_KEY, "quantity", outcome.alias("outcome")
    )


def process_purchases(store: Store, commands: DataFrame) -> None:
    """Fill new purchases from the latest counts, append ``outcomes``, and write remaining stock to ``inventory``."""
    stock_counts = stock.counts(commands)
    if "inventory" in store:
        # A stored row keeps the id and timestamp of its stock count, so only a later count supersedes it.
        stock_counts = unseen(stock_counts, store, "inventory").unionByName(
            store.read("inventory")
        )
    inventory = materialize(stock.get_latest_counts(stock_counts))
    new_purchases = materialize(
        unseen(stock.get_distinct_purchases(commands), store, "outcomes")
    )
    with store.commit() as commit:
        outcomes = commit.append(
            "outcomes", stock.allocate_stock(inventory, new_purchases)
        )
        commit.replace("inventory", stock.deduct_sales(inventory, outcomes))


def unseen(commands: DataFrame, store: Store, table_name: str) -> DataFrame:
    """Return the commands not yet in the stored table. File statistics prune files that contain only lower ids."""
    if table_name not in store:
        return commands
    existing = store.read(table_name).filter(
        col("op_id") >= commands.agg(F.min("op_id")).first()[0]
    )
    return commands.join(existing, "op_id", "left_anti").select(*commands.columns)
