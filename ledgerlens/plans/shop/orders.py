"""Order listings and order documents. Jobs with an optional id filter return all rows when it is omitted."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlens.functions.times import Period
from ledgerlens.operators import orders as ordering
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import read_table, read_tables


def latest_orders(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the most recent orders across all users."""
    return ordering.get_latest_orders(read_table(spark, data_dir, "shop_orders"), count)


def user_order_history(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Return each user's full order history, numbered from newest to oldest."""
    return ordering.build_order_history(
        read_table(spark, data_dir, "shop_orders", user_id=user_id)
    )


def orders_in_period(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-03-15 14:30",
    end: str = "2024-09-30",
) -> DataFrame:
    """Return the orders created in a period.

    Bounds are dates or minute-precision timestamps. A date-only ``end`` includes that entire day.
    """
    return read_table(spark, data_dir, "shop_orders").filter(
        Period.parse(start, end).holds("created_at")
    )


def status_counts(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-03-15 14:30",
    end: str = "2024-09-30",
) -> DataFrame:
    """Count the orders in a period by status, most common status first."""
    return ordering.count_by_status(
        read_table(spark, data_dir, "shop_orders"), Period.parse(start, end)
    )


def order_lines(
    spark: SparkSession, data_dir: str, order_id: int | None = None
) -> DataFrame:
    """Join orders, items and products into denormalized order lines, optionally for a single order."""
    orders = read_table(spark, data_dir, "shop_orders", order_id=order_id)
    return ordering.build_order_lines(
        orders, *read_tables(spark, data_dir, "shop_order_items", "shop_products")
    )


def order_totals(
    spark: SparkSession,
    data_dir: str,
    threshold: Decimal = ordering.EXPENSIVE_ORDER_TOTAL,
) -> DataFrame:
    """Return each order's item count and total, flagging totals above ``threshold``."""
    totals = ordering.with_totals(
        *read_tables(spark, data_dir, "shop_orders", "shop_order_items")
    )
    is_expensive = (col("order_total") > threshold).alias("is_expensive")
    return totals.select("order_id", "item_count", "order_total", is_expensive)


def order_details(
    spark: SparkSession, data_dir: str, order_id: int | None = None
) -> DataFrame:
    """Return one nested document per order with its items, their products, line totals and the order total."""
    orders = read_table(spark, data_dir, "shop_orders", order_id=order_id)
    return ordering.build_order_details(
        orders, *read_tables(spark, data_dir, "shop_order_items", "shop_products")
    )


def recent_orders(
    spark: SparkSession, data_dir: str, count: int = 10, user_id: int | None = None
) -> DataFrame:
    """Return each user's most recent orders with their items and product names."""
    orders = read_table(spark, data_dir, "shop_orders", user_id=user_id)
    items, products = read_tables(spark, data_dir, "shop_order_items", "shop_products")
    return ordering.get_recent_orders_per_user(orders, items, products, count)


def clustered_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster orders by user, newest first, to enable file skipping on single-user reads.

    Writes ``orders``, and returns each order with its file name and row index within that file.
    """
    clustered = ordering.cluster_by_user(read_table(spark, data_dir, "shop_orders"))
    stored = Store(spark, output).publish("orders", clustered)
    return stored.select(
        "*", "_metadata.file_name", col("_metadata.row_index").alias("row_in_file")
    )
