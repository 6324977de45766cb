"""Incremental sales aggregates over a stream of order items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from ledgerlens.functions.money import MONEY
from ledgerlens.operators.products import (
    METRICS,
    aggregate_product_sales,
    get_top_products,
)
from ledgerlens.operators.relational import union_all, upsert
from ledgerlens.operators.revenue import REPORT_KEY, monthly_revenue
from ledgerlens.sources.keyed_table import KeyedTable
from ledgerlens.sources.scratch import empty_table, materialize
from ledgerlens.sources.store import Commit, Store
from ledgerlens.streaming.batches import commit_each_batch


class LiveRevenue:
    """Maintains the ``monthly_revenue`` table by adding each micro-batch's revenue to the stored totals.

    Joining per micro-batch, rather than on the stream, lets adaptive query execution handle skew from hot products.
    """

    def __init__(
        self,
        store: Store,
        orders: DataFrame,
        products: DataFrame,
        categories: DataFrame,
    ):
        self._store = store
        self._orders = orders
        self._products = products
        self._categories = categories
        schema = f"order_month string, category_name string, revenue {MONEY}, line_count bigint"
        self._totals = KeyedTable(store, "monthly_revenue", REPORT_KEY, schema)

    def follow(self, items_df: DataFrame) -> DataStreamWriter:
        return commit_each_batch(items_df, self._store, self._add)

    def read(self) -> DataFrame:
        return self._totals.read()

    def _add(self, items_df: DataFrame, commit: Commit) -> None:
        # New items mostly belong to new orders, so filtering on their ID range lets the scan skip old orders.
        min_order_id, max_order_id = items_df.agg(
            F.min("order_id"), F.max("order_id")
        ).first()
        orders_df = self._orders.filter(
            col("order_id").between(min_order_id, max_order_id)
        )
        self._totals.add(
            commit,
            monthly_revenue(orders_df, items_df, self._products, self._categories),
        )


class Leaderboards:
    """Maintains the ``boards`` table, which holds the top products per metric.

    A return can lower a score and move any other product into the top N, so ``scores`` tracks every product.
    """

    _BOARDS = f"metric string, place int, product_id bigint, name string, score {MONEY}"

    def __init__(self, store: Store, products: DataFrame, count: int):
        self._store = store
        self._products = products
        self._count = count
        self._scores = KeyedTable(
            store,
            "scores",
            ["product_id"],
            f"product_id bigint, units bigint, revenue {MONEY}",
        )

    def follow(self, items_df: DataFrame) -> DataStreamWriter:
        return commit_each_batch(items_df, self._store, self._publish)

    def read(self) -> DataFrame:
        return self._store.read("boards", empty_table(self._store.spark, self._BOARDS))

    def _publish(self, items_df: DataFrame, commit: Commit) -> None:
        updates_df = materialize(self._scores.plus(aggregate_product_sales(items_df)))
        self._scores.upsert(commit, updates_df)
        scores_df = upsert(self._scores.read(), updates_df, ["product_id"])
        commit.replace(
            "boards", union_all(self._board(scores_df, metric) for metric in METRICS)
        )

    def _board(self, scores_df: DataFrame, metric: str) -> DataFrame:
        top_df = get_top_products(
            self._products, scores_df, metric, self._count, include_unsold=False
        )
        return top_df.select(
            lit(metric).alias("metric"),
            "place",
            "product_id",
            "name",
            col("score").cast(MONEY),
        )
