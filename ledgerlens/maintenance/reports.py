"""Reports materialized in a store so that readers don't have to recompute them."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerlens.functions.times import timestamp_ntz_literal
from ledgerlens.operators.products import aggregate_product_sales, get_top_products
from ledgerlens.operators.relational import upsert
from ledgerlens.operators.revenue import REPORT_KEY, monthly_revenue
from ledgerlens.sources.scratch import materialize
from ledgerlens.sources.store import Store


class RevenueView:
    """Materialized view stored as ``monthly_revenue``. Refreshes never delete rows, so archived months are retained."""

    _TABLE = "monthly_revenue"

    def __init__(self, store: Store):
        self._store = store

    def refresh(
        self,
        orders: DataFrame,
        items: DataFrame,
        products: DataFrame,
        categories: DataFrame,
        refresh_no: int | None = None,
    ) -> None:
        """Upsert revenue for the months in the input tables. An already applied ``refresh_no`` is skipped."""
        last_refresh_no = self._store.properties.get("refresh_no", 0)
        refresh_no = last_refresh_no + 1 if refresh_no is None else refresh_no
        if refresh_no <= last_refresh_no:
            return
        revenue = monthly_revenue(orders, items, products, categories)
        rows = revenue.select(
            *REPORT_KEY, "revenue", lit(refresh_no).alias("refresh_no")
        )
        if self._TABLE in self._store:
            rows = upsert(self.read(), materialize(rows), REPORT_KEY)
        with self._store.commit(refresh_no=refresh_no) as commit:
            commit.replace(self._TABLE, rows)

    def read(self) -> DataFrame:
        return self._store.read(self._TABLE)


class TopProductsCache:
    """Persistent cache with one ranking per metric and size. Entries expire once they are older than ``max_age``."""

    def __init__(self, store: Store, max_age: timedelta):
        self._store = store
        self._max_age = max_age

    def get(
        self,
        products: DataFrame,
        items: DataFrame,
        metric: str,
        count: int,
        now: datetime,
    ) -> DataFrame:
        """Return the ranking with ``refreshed_at``. A cache hit neither resets the TTL nor reads the inputs."""
        cache_key = f"top_{count}_by_{metric}"
        refreshed_at = self._store.properties.get(cache_key)
        if (
            refreshed_at is None
            or now - datetime.fromisoformat(refreshed_at) > self._max_age
        ):
            top_products = get_top_products(
                products, aggregate_product_sales(items), metric, count
            )
            with self._store.commit(**{cache_key: now.isoformat()}) as commit:
                commit.replace(
                    cache_key,
                    top_products.withColumn("refreshed_at", timestamp_ntz_literal(now)),
                )
        return self._store.read(cache_key)
