"""Revenue and buyers per month and category name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    desc,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
)

from ledgerlens.functions.money import total_revenue
from ledgerlens.functions.times import month_label, month_start

REPORT_KEY = ["order_month", "category_name"]

# A HyperLogLog sketch with 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
_BUYER_SKETCH_BITS = 14


def monthly_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate revenue and ``line_count`` by month and category name.

    Only items with a matching order, product and category are included, regardless of order status.
    Categories with the same name are merged.
    """
    per_category = (
        _build_sale_lines(orders, items, products)
        .groupBy("month", "category_id")
        .agg(total_revenue().alias("revenue"), count("*").alias("line_count"))
    )
    return (
        _with_labels(per_category, categories)
        .groupBy(*REPORT_KEY)
        .agg(F.sum("revenue").alias("revenue"), F.sum("line_count").alias("line_count"))
    )


def rank_within_month(revenue: DataFrame) -> DataFrame:
    """Rank each month's categories by descending revenue. Each month has one row per category name."""
    month_window = Window.partitionBy("order_month").orderBy(
        desc("revenue"), asc_nulls_last("category_name")
    )
    return revenue.withColumn("place", row_number().over(month_window))


def estimate_monthly_buyers(
    orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Estimate distinct buyers per month and category name, per month, per category name and overall.

    HyperLogLog sketches are built once at the finest grain, then merged for the coarser grains.
    """
    sketches = (
        _build_sale_lines(
            orders.dropna(subset=["user_id", "created_at"]), items, products
        )
        .groupBy("month", "category_id")
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("user_id", _BUYER_SKETCH_BITS).alias("sketch"),
        )
    )
    grain_by_grouping_id = lit(["month_category", "month", "category", "all"])
    return (
        _with_labels(sketches, categories)
        .cube(*REPORT_KEY)
        .agg(
            grain_by_grouping_id[grouping_id()].alias("grain"),
            F.sum("lines").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
        .select("grain", *REPORT_KEY, "line_count", "buyers")
    )


def _build_sale_lines(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Add numeric month and category keys to items. Labels are added after aggregation to reduce shuffle size."""
    order_months = orders.select(
        "order_id", "user_id", month_start("created_at").alias("month")
    )
    return items.join(products.select("product_id", "category_id"), "product_id").join(
        order_months, "order_id"
    )


def _with_labels(per_category: DataFrame, categories: DataFrame) -> DataFrame:
    enriched = per_category.join(
        categories.withColumnRenamed("name", "category_name"), "category_id"
    )
    return enriched.withColumn("order_month", month_label("month"))
