"""Maintain a history of daily stock and sales, restating it for late-arriving commands.

Each product with new commands is rolled back to the start of the earliest affected day. Its daily balances
from that day onward are revoked. Their opening quantities provide the starting balances, so no earlier
history is read. The product's commands are then replayed from that day.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by

from ledgerlens.functions.times import EPOCH
from ledgerlens.operators.relational import upsert
from ledgerlens.operators.stock import STOCK_KEY, get_valid_commands
from ledgerlens.operators.stock_ledger import compute_daily_balances
from ledgerlens.session import run_concurrently
from ledgerlens.sources.parted_table import REVISION, Journal, PartedTable
from ledgerlens.sources.scratch import materialize, materialize_with_count
from ledgerlens.sources.store import Commit, Store

COMMANDS = PartedTable("commands", ["product_id"], marks=["stock_date", "op_id"])
CLOSING_STOCK = Journal(
    "daily_stock",
    ["product_id"],
    marks=["stock_date"],
    identity=[*STOCK_KEY, "stock_date"],
)
BALANCES = PartedTable("balances", ["product_id"])


def update_daily_stock(store: Store, commands: DataFrame) -> None:
    """Store new ``commands``, append the restated days to ``daily_stock``, and update ``balances``."""
    dated_commands = commands.drop("buyer").withColumn(
        "stock_date", col("requested_at").cast("date")
    )
    new, size = materialize_with_count(
        get_valid_commands(COMMANDS.unseen(store, dated_commands, "op_id"))
    )
    if size or CLOSING_STOCK.name not in store:
        with store.commit() as commit:
            update_balances = (
                partial(_restate_balances, store)
                if CLOSING_STOCK.name in store
                else _initialize_balances
            )
            run_concurrently(
                store.spark,
                *(
                    partial(step, commit, new, size)
                    for step in (COMMANDS.append, update_balances)
                )
            )


def read_daily_stock(store: Store) -> DataFrame:
    return CLOSING_STOCK.read(store).drop(REVISION)


def read_balances_as_of(store: Store, day: date) -> DataFrame:
    """Return the closing ``quantity`` and last activity date of each stock key as of the end of ``day``."""
    daily_balances = CLOSING_STOCK.read(
        store,
        only=lambda folder: folder.overlaps(
            "stock_date", highest=(day - EPOCH.date()).days
        ),
    )
    return _get_latest_balances(daily_balances.filter(col("stock_date") <= day))


def _initialize_balances(commit: Commit, new: DataFrame, size: int) -> None:
    daily_balances = CLOSING_STOCK.append(
        commit,
        compute_daily_balances(new, new.select(*STOCK_KEY, "quantity").limit(0)),
        size,
    )
    BALANCES.append(
        commit, _get_latest_balances(daily_balances).drop("stock_date"), size
    )


def _restate_balances(store: Store, commit: Commit, new: DataFrame, size: int) -> None:
    restart_dates = materialize(
        new.groupBy("product_id").agg(F.min("stock_date").alias("stock_date"))
    )
    products = restart_dates.select("product_id")

    def read_since_restart(table: PartedTable) -> DataFrame:
        rows = table.near(store, restart_dates, since="stock_date")
        joined = rows.join(restart_dates.toDF("product_id", "restart"), "product_id")
        return joined.filter(col("stock_date") >= col("restart")).select(*rows.columns)

    (stale_balances, stale_count), replay_commands, current_balances = run_concurrently(
        store.spark,
        lambda: materialize_with_count(read_since_restart(CLOSING_STOCK)),
        lambda: read_since_restart(COMMANDS),
        lambda: BALANCES.fetch(store, products),
    )
    restored_balances = stale_balances.groupBy(*STOCK_KEY).agg(
        min_by("opening", "stock_date").alias("quantity")
    )
    opening_balances, _ = materialize_with_count(
        upsert(current_balances, restored_balances, STOCK_KEY)
    )
    daily_balances, _ = run_concurrently(
        store.spark,
        lambda: CLOSING_STOCK.append(
            commit,
            compute_daily_balances(new.unionByName(replay_commands), opening_balances),
            size + stale_count,
        ),
        lambda: CLOSING_STOCK.revoke(commit, stale_balances, stale_count),
    )
    BALANCES.replace_keys(
        commit,
        products,
        upsert(
            opening_balances,
            _get_latest_balances(daily_balances).drop("stock_date"),
            STOCK_KEY,
        ),
    )


def _get_latest_balances(daily_balances: DataFrame) -> DataFrame:
    latest_values = max_by("closing", "stock_date").alias("quantity"), F.max(
        "stock_date"
    ).alias("stock_date")
    return daily_balances.groupBy(*STOCK_KEY).agg(*latest_values)
