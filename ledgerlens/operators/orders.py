"""Build order histories, totals and nested documents from orders and their line items."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    nullif,
)

from ledgerlens.functions.money import line_total, money_or_zero, total_revenue
from ledgerlens.functions.times import Period, units_since_epoch
from ledgerlens.operators.relational import nest, top_n, top_n_per_key, unnest
from ledgerlens.operators.timelines import descending, number_rows
from ledgerlens.sources.scratch import materialize

EXPENSIVE_ORDER_TOTAL = Decimal(1000)
UNKNOWN_PRODUCT = "Unknown Product"


def newest_first() -> list[Column]:
    return [desc_nulls_last("created_at"), desc("order_id")]


def get_latest_orders(orders: DataFrame, limit: int) -> DataFrame:
    return top_n(orders, newest_first(), limit).select("place", *orders.columns)


def build_order_history(orders: DataFrame) -> DataFrame:
    """Number each user's orders from newest to oldest, excluding orders without a user."""
    sort_keys = [*descending(units_since_epoch("created_at")), bitwise_not("order_id")]
    numbered = number_rows(
        orders.filter(col("user_id").isNotNull()), ["user_id"], sort_keys
    )
    return numbered.select("user_id", "place", "order_id", "created_at", "status")


def cluster_by_user(orders: DataFrame) -> DataFrame:
    """Sort orders by user so that single-user reads can skip data using Parquet statistics.

    Range partitioning uses the full sort key, so a user with very many orders spans several files.
    """
    return orders.orderBy(asc_nulls_last("user_id"), *newest_first())


def count_by_status(orders: DataFrame, period: Period) -> DataFrame:
    counts = (
        orders.filter(period.holds("created_at"))
        .groupBy("status")
        .agg(count("*").alias("order_count"))
    )
    ranked = number_rows(
        materialize(counts), [], [-col("order_count"), col("status").isNull(), "status"]
    )
    return ranked.withColumn("place", col("place").cast("int"))


def build_order_lines(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one denormalized row per item that has a matching order and product."""
    return (
        items.join(orders, "order_id")
        .join(_rename_product_columns(products), "product_id")
        .select(
            "order_item_id",
            "order_id",
            "user_id",
            "created_at",
            "status",
            "product_id",
            "product_name",
            "quantity",
            col("price").alias("sale_price"),
            "catalog_price",
            line_total().alias("line_total"),
        )
    )


def with_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``item_count`` and ``order_total`` to each order, both 0 if it has no items."""
    totals = items.groupBy("order_id").agg(
        count("*").alias("item_count"), total_revenue().alias("order_total")
    )
    return orders.join(totals, "order_id", "left").withColumns(
        {
            "item_count": coalesce("item_count", lit(0)),
            "order_total": money_or_zero("order_total"),
        }
    )


def nest_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Nest each order's items, unchanged, in the ``order_items`` array column."""
    return nest(orders, items, ["order_id"], "order_items")


def flatten_order_documents(documents: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Explode the output of ``nest_order_items`` into one row per item.

    With ``keep_empty``, an order without items produces one row with null item columns.
    """
    exploded = unnest(documents, "order_items", "item_no", keep_empty)
    return exploded.select(
        "order_id",
        "item_no",
        "user_id",
        "order_item_id",
        "product_id",
        "quantity",
        "price",
    )


def build_order_details(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each order with its total and its nested items, enriched with product details and line totals."""
    lines = items.join(_rename_product_columns(products), "product_id", "left").select(
        "order_id",
        "order_item_id",
        "product_id",
        coalesce(nullif("product_name", lit("")), lit(UNKNOWN_PRODUCT)).alias(
            "product_name"
        ),
        "category_id",
        "catalog_price",
        "quantity",
        "price",
        line_total().alias("line_total"),
    )
    documents = nest(
        orders,
        lines,
        ["order_id"],
        "order_items",
        F.sum("line_total").alias("order_total"),
    )
    return documents.withColumn("order_total", money_or_zero("order_total"))


def get_recent_orders_per_user(
    orders: DataFrame, items: DataFrame, products: DataFrame, limit: int
) -> DataFrame:
    """Return each user's latest ``limit`` orders with nested items, excluding items without a matching product."""
    recent_orders = top_n_per_key(
        orders.filter(col("user_id").isNotNull()), ["user_id"], newest_first(), limit
    )
    lines = (
        items.join(recent_orders, "order_id", "left_semi")
        .join(_rename_product_columns(products), "product_id")
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            "product_name",
            "quantity",
            "price",
            "catalog_price",
        )
    )
    documents = nest_order_items(recent_orders, lines)
    return documents.select(
        "user_id", "place", "order_id", "created_at", "status", "order_items"
    )


def _rename_product_columns(products: DataFrame) -> DataFrame:
    return products.withColumnsRenamed(
        {"name": "product_name", "price": "catalog_price"}
    )
