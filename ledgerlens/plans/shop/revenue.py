"""Batch and streaming jobs for monthly revenue per category."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import revenue
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import read_tables, stream_table
from ledgerlens.streaming.batches import run_available_now
from ledgerlens.streaming.sales import LiveRevenue

_INPUTS = ("shop_orders", "shop_order_items", "shop_products", "shop_categories")


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month and category name, ranked by descending revenue within each month.

    Revenue is the sum of quantity times sale price for items with a matching order, product and category.
    Categories with the same name are merged, and undated orders are grouped under a separate month.
    """
    totals = revenue.monthly_revenue(*read_tables(spark, data_dir, *_INPUTS))
    return revenue.rank_within_month(totals.drop("line_count"))


def monthly_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct buyer counts for the monthly revenue, at four aggregation levels."""
    return revenue.estimate_monthly_buyers(*read_tables(spark, data_dir, *_INPUTS))


def monthly_revenue_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update a stored table of monthly revenue per category from the order item stream."""
    static_tables = read_tables(
        spark, data_dir, "shop_orders", "shop_products", "shop_categories"
    )
    live_revenue = LiveRevenue(Store(spark, output), *static_tables)
    run_available_now(
        live_revenue.follow(
            stream_table(spark, data_dir, "shop_order_items", files_per_batch)
        )
    )
    return live_revenue.read()
