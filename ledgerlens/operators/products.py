"""Product rankings by price and sales."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, desc_nulls_last, lit

from ledgerlens.functions.money import total_revenue, total_units
from ledgerlens.operators.relational import top_n
from ledgerlens.operators.timelines import number_rows

# Maps each ranking metric to its column in the output of ``aggregate_product_sales``.
METRICS = {"sales": "units", "revenue": "revenue"}

_PRICE_ORDER = ["price", "product_id"]


def filter_by_price_range(
    products: DataFrame, min_price: Decimal, max_price: Decimal
) -> DataFrame:
    """Filter products to an inclusive price range. A bound of 0 or less is ignored."""
    if min_price > 0:
        products = products.filter(col("price") >= min_price)
    if max_price > 0:
        products = products.filter(col("price") <= max_price)
    return products


def rank_by_price(products: DataFrame) -> DataFrame:
    return number_rows(products, [], _PRICE_ORDER)


def rank_by_price_per_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Rank products by price within each known category and add the category name."""
    ranked = number_rows(
        products.filter(col("category_id").isNotNull()), ["category_id"], _PRICE_ORDER
    )
    enriched = ranked.join(
        categories.withColumnRenamed("name", "category_name"), "category_id"
    )
    return enriched.select(
        "category_id", "place", "category_name", "product_id", "name", "price"
    )


def build_price_ranking(products: DataFrame) -> DataFrame:
    """Return each priced product's overall price rank and its rank within its category, if any."""
    priced = products.select("product_id", "category_id", "price").filter(
        col("price").isNotNull()
    )
    categorized = priced.filter(col("category_id").isNotNull())
    overall_ranks = number_rows(priced, [], _PRICE_ORDER, "overall_place")
    category_ranks = number_rows(
        categorized, ["category_id"], _PRICE_ORDER, "category_place"
    )
    return overall_ranks.join(
        category_ranks.select("product_id", "category_place"), "product_id", "left"
    )


def aggregate_product_sales(items: DataFrame) -> DataFrame:
    """Aggregate order items into total units and revenue per product."""
    return (
        items.filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(total_units().alias("units"), total_revenue().alias("revenue"))
    )


def get_top_products(
    products: DataFrame,
    sales: DataFrame,
    metric: str,
    n: int,
    include_unsold: bool = True,
) -> DataFrame:
    """Return the top ``n`` products by an ``aggregate_product_sales`` metric, breaking ties by higher price."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {sorted(METRICS)}, got {metric!r}")
    scored = products.join(
        sales, "product_id", "left" if include_unsold else "inner"
    ).select(*products.columns, coalesce(METRICS[metric], lit(0)).alias("score"))
    top_products = top_n(
        scored, [desc("score"), desc_nulls_last("price"), "product_id"], n
    )
    return top_products.select("place", *scored.columns)


def get_top_sellers(products: DataFrame, sales: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` products by revenue.

    The catalog is joined after the limit, so an unknown product leaves a gap in the ranking.
    """
    top_sales = top_n(sales, [desc("revenue"), "product_id"], n)
    return top_sales.join(products, "product_id").select(
        "place", "product_id", "name", "revenue", col("units").alias("quantity_sold")
    )
