"""Build the key-value store indexes (lists, sets and sorted sets) that serve the shop's queries.

Each entry is a row of ``index_key``, ``member`` and ``score``, so no index has to fit in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, inline, lit, struct

from ledgerlens.functions.money import MONEY, money_or_zero
from ledgerlens.functions.times import SECOND, units_since_epoch
from ledgerlens.operators.orders import build_order_history
from ledgerlens.operators.products import aggregate_product_sales
from ledgerlens.operators.purchases import distinct_purchases
from ledgerlens.operators.relational import union_all

SALES_INDEX_KEY = "products:by_sales"


def build_index_entries(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    price = money_or_zero("price")
    return union_all(
        [
            _entries(
                products,
                _entry(lit("products:by_price"), "product_id", price),
                _entry(
                    _key("category", "category_id", "products"), "product_id", price
                ),
            ),
            _entries(
                aggregate_product_sales(items),
                _entry(lit(SALES_INDEX_KEY), "product_id", col("units")),
                _entry(lit("products:by_revenue"), "product_id", col("revenue")),
            ),
            _entries(
                orders.filter(col("created_at").isNotNull()),
                _entry(
                    lit("orders:by_time"),
                    "order_id",
                    units_since_epoch("created_at", SECOND),
                ),
            ),
            _entries(
                build_order_history(orders),
                _entry(_key("user", "user_id", "orders"), "order_id", col("place") - 1),
            ),
            _entries(
                items, _entry(_key("order", "order_id", "items"), "order_item_id")
            ),
            _entries(
                distinct_purchases(orders, items),
                _entry(_key("user", "user_id", "purchased"), "product_id"),
            ),
        ]
    )


def _key(prefix: str, id_column: str, suffix: str) -> Column:
    """A key such as ``user:7:orders``, null if the id is."""
    return concat(lit(f"{prefix}:"), col(id_column).cast("string"), lit(f":{suffix}"))


def _entry(key: Column, member_column: str, score: Column | None = None) -> Column:
    return struct(
        key.alias("index_key"),
        col(member_column).alias("member"),
        lit(score).cast(MONEY).alias("score"),
    )


def _entries(df: DataFrame, *entries: Column) -> DataFrame:
    return df.select(inline(array(*entries))).filter(col("index_key").isNotNull())
