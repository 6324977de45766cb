"""Jobs that maintain the inventory from the stock command log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.maintenance.daily_stock import (
    read_balances_as_of,
    update_daily_stock,
    read_daily_stock,
)
from ledgerlens.maintenance.inventory import (
    merge_counts,
    read_merge_outcomes,
    record_transfers,
    process_purchases,
)
from ledgerlens.operators import stock
from ledgerlens.operators.relational import split_into_equal_ranges
from ledgerlens.operators.stock_ledger import replay_ledger
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import read_table, stream_table
from ledgerlens.streaming.batches import run_available_now
from ledgerlens.streaming.stock import LimitedSale, TransferTotals


def stock_transfers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the counts and transfers in time order, record each transfer, and return the inventory.

    A count sets a warehouse's quantity. A transfer initializes missing rows to 0 and may leave its source
    negative. Purchases are ignored. Maintains ``inventory``, ``transfer_history``, ``counts``, and ``skipped``
    (commands with a missing field). Later runs are incremental: they read and rewrite only the affected data.
    """
    store = Store(spark, output)
    record_transfers(store, read_table(spark, data_dir, "stock_ops"))
    return store.read("inventory").select(*stock.STOCK_KEY, "quantity")


def transfer_history(
    spark: SparkSession, data_dir: str, product_id: int | None = None
) -> DataFrame:
    """Return the complete transfers, deduplicated, with product, source, destination, quantity and timestamp."""
    return stock.get_distinct_transfers(
        read_table(spark, data_dir, "stock_ops", product_id=product_id)
    )


def stock_count_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest counts into the stored inventory and report which rows were kept, inserted or replaced."""
    store = Store(spark, output)
    merge_counts(store, read_table(spark, data_dir, "stock_ops"))
    return read_merge_outcomes(store)


def stock_allocation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Allocate stock from the latest counts to purchases in time order, without overselling.

    Each purchase takes one unit from the first warehouse by name that has stock, or is marked ``out_of_stock``.
    Transfers are ignored. Maintains ``outcomes`` and the remaining ``inventory``.
    """
    store = Store(spark, output)
    process_purchases(store, read_table(spark, data_dir, "stock_ops"))
    return store.read("outcomes")


def stock_ledger_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay counts, transfers and purchases together to compute each warehouse's actual balance and sales.

    Writes ``inventory`` and ``failed_purchases``. Always starts from an empty inventory.
    """
    inventory, failed_purchases = replay_ledger(
        read_table(spark, data_dir, "stock_ops")
    )
    with Store(spark, output).commit() as commit:
        return commit.replace_all(
            {"inventory": inventory, "failed_purchases": failed_purchases}
        )["inventory"]


def stock_daily_close(
    spark: SparkSession, data_dir: str, output: str | None = None, instalments: int = 3
) -> DataFrame:
    """Maintain each warehouse's daily stock and sales history, using the rules of ``stock_ledger_replay``.

    A balance has one row for each day on which a command affected it. A late-arriving command for a closed
    day restates only its own product, from that day onward. Commands are committed in ``instalments``
    batches in ascending ``op_id`` order, so an interruption loses only the batch in progress.
    """
    store = Store(spark, output)
    for batch in split_into_equal_ranges(
        read_table(spark, data_dir, "stock_ops"), "op_id", instalments
    ):
        update_daily_stock(store, batch)
    return read_daily_stock(store)


def stock_on_date(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    """Read all closing balances as of ``day`` from the output folder of ``stock_daily_close``."""
    return read_balances_as_of(Store(spark, data_dir), day)


def stock_balance_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain inbound and outbound totals per warehouse from a transfer stream that may contain retries."""
    totals = TransferTotals(Store(spark, output))
    run_available_now(
        totals.follow(stream_table(spark, data_dir, "stock_ops", files_per_batch))
    )
    return totals.read()


def stock_allocation_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Allocate the counted stock to a stream of purchases without overselling, and return per-product totals."""
    inventory = stock.get_latest_counts(
        stock.counts(read_table(spark, data_dir, "stock_ops"))
    )
    sale = LimitedSale(Store(spark, output), inventory)
    run_available_now(
        sale.follow(stream_table(spark, data_dir, "stock_ops", files_per_batch))
    )
    return sale.read()
