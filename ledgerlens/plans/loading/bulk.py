"""Bulk data generation and deletion jobs, e.g. for load testing."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerlens.operators.changes import delete_first_rows
from ledgerlens.sources.generators import random_values, generate_orders
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import read_table

log = logging.getLogger(__name__)


def random_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = 0,
    min_rows: int = 10_000,
) -> DataFrame:
    """Write ``random_values``, a table of ids with uniformly distributed random values.

    The row count matches the number of order items, with a minimum of ``min_rows``.
    """
    num_rows = max(read_table(spark, data_dir, "shop_order_items").count(), min_rows)
    return Store(spark, output).publish(
        "random_values", random_values(spark, num_rows, seed)
    )


def synthetic_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    anchor: datetime = datetime(2025, 7, 1),
    min_rows: int = 50_000,
) -> DataFrame:
    """Write ``synthetic_orders``, evenly distributed across time and users.

    The row count matches the number of real orders, with a minimum of ``min_rows``.
    """
    num_rows = max(read_table(spark, data_dir, "shop_orders").count(), min_rows)
    return Store(spark, output).publish(
        "synthetic_orders", generate_orders(spark, num_rows, anchor)
    )


def delete_first_n(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    count: int = 10_000,
    run_id: int = 1,
) -> DataFrame:
    """Delete the ``count`` rows with the lowest ids from ``order_items``, a stored copy of the input.

    Returns every input item id with a ``deleted`` flag. Retries are idempotent: pass a higher ``run_id``
    to delete more rows.
    """
    items = read_table(spark, data_dir, "shop_order_items")
    store = Store(spark, output)
    if "order_items" not in store:
        store.publish("order_items", items)
    if run_id > store.properties.get("run_id", run_id - 1):
        remaining, deleted_count = delete_first_rows(
            store.read("order_items"), "order_item_id", count
        )
        with store.commit(run_id=run_id, deleted_rows=deleted_count) as commit:
            commit.replace("order_items", remaining)
    log.info("rows deleted by run %(run_id)d: %(deleted_rows)d", store.properties)
    remaining_ids = store.read("order_items").select(
        "order_item_id", lit(False).alias("deleted")
    )
    return (
        items.select("order_item_id")
        .join(remaining_ids, "order_item_id", "left")
        .fillna({"deleted": True})
    )
