"""Market basket analysis of products bought in the same order."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import baskets
from ledgerlens.sources.tables import read_tables


def basket_pairs(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the product pairs that co-occur most often within an order.

    Counts pairs of order lines rather than orders, so a product on two lines pairs twice with every other line.
    """
    return baskets.get_top_pairs(_members(spark, data_dir), count)


def basket_rules(spark: SparkSession, data_dir: str, min_baskets: int = 5) -> DataFrame:
    """Mine association rules between product pairs, with confidence and lift.

    Confidence is the fraction of the antecedent's baskets that also contain the consequent. Lift is confidence
    divided by the consequent's share of all baskets. ``min_baskets`` is the minimum support count for a pair.
    """
    return baskets.mine_association_rules(_members(spark, data_dir), min_baskets)


def frequent_baskets(
    spark: SparkSession, data_dir: str, min_baskets: int = 20
) -> DataFrame:
    """Mine frequent itemsets of two or more products that appear in at least ``min_baskets`` orders."""
    return baskets.mine_frequent_itemsets(_members(spark, data_dir), min_baskets)


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.build_basket_items(
        *read_tables(spark, data_dir, "shop_orders", "shop_order_items")
    )
