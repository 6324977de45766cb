"""Materialized views and cached results that serve queries without scanning order items."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.maintenance.reports import RevenueView, TopProductsCache
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import read_tables


def monthly_revenue_view(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the current monthly revenue per category into the materialized view and return the view."""
    view = RevenueView(Store(spark, output))
    view.refresh(
        *read_tables(
            spark,
            data_dir,
            "shop_orders",
            "shop_order_items",
            "shop_products",
            "shop_categories",
        )
    )
    return view.read()


def stored_top_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    metric: str = "sales",
    count: int = 5,
    max_age: timedelta = timedelta(seconds=60),
    now: datetime | None = None,
) -> DataFrame:
    """Return the top products by sales or revenue, recomputing only if the cached result has expired."""
    products, items = read_tables(spark, data_dir, "shop_products", "shop_order_items")
    now = now or datetime.now(UTC).replace(tzinfo=None)
    return TopProductsCache(Store(spark, output), max_age).get(
        products, items, metric, count, now
    )
