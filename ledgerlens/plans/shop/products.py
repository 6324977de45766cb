"""Price lists, sales per product and leaderboards."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerlens.operators import products as catalog
from ledgerlens.operators.relational import fetch_by_key
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import read_table, stream_table
from ledgerlens.streaming.batches import run_available_now
from ledgerlens.streaming.sales import Leaderboards


def product_lookup(
    spark: SparkSession, data_dir: str, product_id: int | None = None
) -> DataFrame:
    """Look up one product, or all products referenced in ``stock_ops``, and flag ids that don't exist."""
    if product_id is None:
        lookup_keys = read_table(spark, data_dir, "stock_ops")
    else:
        lookup_keys = spark.range(1).select(
            lit(product_id).cast("bigint").alias("product_id")
        )
    return fetch_by_key(
        lookup_keys,
        read_table(spark, data_dir, "shop_products", product_id=product_id),
        "product_id",
    )


def products_by_price(
    spark: SparkSession,
    data_dir: str,
    minimum: Decimal = Decimal(50),
    maximum: Decimal = Decimal(0),
) -> DataFrame:
    """Return the products in a price range, cheapest first. Bounds of 0 or less are ignored."""
    products = read_table(spark, data_dir, "shop_products")
    return catalog.rank_by_price(
        catalog.filter_by_price_range(products, minimum, maximum)
    )


def products_by_category(
    spark: SparkSession,
    data_dir: str,
    minimum: Decimal = Decimal(50),
    maximum: Decimal = Decimal(1000),
    category_id: int | None = None,
) -> DataFrame:
    """Return each category's products in a price range, cheapest first, with the category name."""
    products = read_table(spark, data_dir, "shop_products", category_id=category_id)
    categories = read_table(spark, data_dir, "shop_categories")
    return catalog.rank_by_price_per_category(
        catalog.filter_by_price_range(products, minimum, maximum), categories
    )


def price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by price, both overall and within their category. Unpriced products are excluded."""
    return catalog.build_price_ranking(read_table(spark, data_dir, "shop_products"))


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units sold and revenue for each product that appears on an order line."""
    return catalog.aggregate_product_sales(
        read_table(spark, data_dir, "shop_order_items")
    )


def top_products_by_sales(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top catalog products by units sold. Unsold products are ranked with a score of 0."""
    products = read_table(spark, data_dir, "shop_products")
    return catalog.get_top_products(
        products, product_sales(spark, data_dir), "sales", count
    )


def top_products_by_revenue(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top catalog products by revenue at sale prices. Unsold products are ranked with a score of 0."""
    products = read_table(spark, data_dir, "shop_products")
    return catalog.get_top_products(
        products, product_sales(spark, data_dir), "revenue", count
    )


def top_sellers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top products by revenue, with their units sold and names.

    Names are joined after the top-N limit, so a product missing from the catalog leaves a gap in ``place``.
    """
    products = read_table(spark, data_dir, "shop_products")
    return catalog.get_top_sellers(products, product_sales(spark, data_dir), count)


def product_scores_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    count: int = 5,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the units-sold and revenue leaderboards from the order item stream."""
    leaderboards = Leaderboards(
        Store(spark, output), read_table(spark, data_dir, "shop_products"), count
    )
    run_available_now(
        leaderboards.follow(
            stream_table(spark, data_dir, "shop_order_items", files_per_batch)
        )
    )
    return leaderboards.read()
