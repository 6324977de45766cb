"""Tests for shop jobs against hand-computed results for a fifteen-order dataset."""

import csv
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import groupby

import pytest

from ledgerlens.functions.times import Period
from ledgerlens.plans.loading.checks import stored_table
from ledgerlens.plans.loading.csv_tables import csv_records_import
from ledgerlens.plans.loading.migrations import shop_checked_load
from ledgerlens.plans.payroll.awards import payroll_awards
from ledgerlens.plans.shop import baskets, customers, orders, products, revenue, views
from ledgerlens.schemas import SHOP_ENTITIES
from ledgerlens.sources.store import Store
from tests.support import (
    bag,
    collect_column,
    physical_plan,
    records,
    stopped_at_commit,
    write_tables,
)

# Category ID -> product ID -> price in cents.
CATALOG = {
    1: {1: 89999, 2: 79999, 3: 119999, 4: 34999},
    2: {5: 1999, 6: 4999, 7: 12999, 8: 7999},
    3: {9: 4599, 10: 5299, 11: 3899, 12: 2599},
    4: {13: 8999, 14: 19999},
    5: {15: 3499, 16: 59999},
    6: {20: 8999},
    7: {19: 2999},
    8: {17: 129999, 18: 5999},
}
# Each order is (user_id, created_at, status, {product_id: quantity}).
ORDERS = [
    (1, "2024-03-15 14:30", "completed", {1: 1, 5: 2}),
    (1, "2024-03-20 16:45", "shipped", {3: 1, 18: 1}),
    (2, "2024-03-25 10:15", "completed", {2: 1, 6: 2, 9: 1}),
    (3, "2024-04-01 13:20", "processing", {4: 1, 13: 1}),
    (3, "2024-04-05 15:55", "completed", {16: 1, 8: 1}),
    (4, "2024-04-10 11:30", "shipped", {7: 1, 10: 1}),
    (5, "2024-04-15 18:00", "completed", {17: 1, 15: 2}),
    (6, "2024-04-20 12:10", "cancelled", {11: 1}),
    (7, "2024-04-25 14:40", "completed", {12: 1, 14: 1}),
    (8, "2024-05-01 16:25", "shipped", {20: 2, 5: 1}),
    (9, "2024-05-05 09:50", "processing", {1: 1, 2: 1}),
    (10, "2024-05-10 19:15", "completed", {19: 2}),
    (2, "2024-05-15 11:05", "shipped", {6: 1, 8: 1}),
    (5, "2024-05-20 13:30", "completed", {3: 1}),
    (8, "2024-06-01 15:45", "completed", {4: 1, 15: 1, 18: 1}),
]
NOON = datetime(2025, 7, 1, 12)


def make_shop_tables(order_specs=ORDERS):
    prices = {
        pid: Decimal(cents) / 100
        for price_list in CATALOG.values()
        for pid, cents in price_list.items()
    }
    order_rows, item_rows = [], []
    for order_id, (user_id, created_at, status, quantities) in enumerate(
        order_specs, 1
    ):
        order_rows.append(
            (order_id, user_id, datetime.fromisoformat(created_at), status)
        )
        for pid, quantity in quantities.items():
            item_rows.append((len(item_rows) + 1, order_id, pid, quantity, prices[pid]))
    return {
        "shop_categories": [(cid, f"category {cid}") for cid in CATALOG],
        "shop_products": [
            (pid, f"product {pid}", cid, prices[pid])
            for cid in CATALOG
            for pid in CATALOG[cid]
        ],
        "shop_orders": order_rows,
        "shop_order_items": item_rows,
    }


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return spark, write_tables(tmp_path_factory.mktemp("shop"), **make_shop_tables())


def test_monthly_revenue(shop):
    report_df = revenue.monthly_category_revenue(*shop)
    totals = collect_column(report_df, "revenue")
    assert (len(totals), sum(totals)) == (17, Decimal("9818.66"))
    march_totals = collect_column(
        report_df.filter("order_month = '2024-03'"), "revenue"
    )
    assert list(map(str, march_totals)) == ["2899.97", "139.96", "59.99", "45.99"]


def test_csv_import_and_validated_load_produce_same_revenue_report(
    spark, shop, tmp_path, output
):
    rows = make_shop_tables() | {
        "shop_users": [
            (user, "Made Up", "made.up@shop.example", NOON) for user in range(1, 11)
        ]
    }
    for entity in SHOP_ENTITIES:
        with open(tmp_path / f"{entity.name}.csv", "w", newline="") as file:
            csv.writer(file, quoting=csv.QUOTE_ALL).writerows(
                [entity.columns, *rows[entity.table]]
            )

    csv_records_import(spark, str(tmp_path), str(tmp_path / "raw"))
    shop_checked_load(spark, str(tmp_path / "raw"), output)
    assert bag(revenue.monthly_category_revenue(spark, output)) == bag(
        revenue.monthly_category_revenue(*shop)
    )


def test_leaderboards(shop):
    assert collect_column(products.top_products_by_sales(*shop), "product_id") == [
        6,
        15,
        5,
        3,
        1,
    ]
    assert collect_column(products.top_products_by_revenue(*shop), "product_id") == [
        3,
        1,
        2,
        17,
        4,
    ]
    assert collect_column(products.top_sellers(*shop, count=3), "product_id") == [
        3,
        1,
        2,
    ]


def test_rfm_counts_cancelled_orders(shop):
    first, *_, last = sorted(customers.rfm(*shop).collect(), key=lambda row: row.place)
    assert tuple(first) == (5, datetime(2024, 5, 20, 13, 30), 2, Decimal("2569.96"), 1)
    assert (last.user_id, last.monetary, last.place) == (6, Decimal("38.99"), 10)


def test_basket_pairs_break_ties_by_product_id(shop):
    assert bag(baskets.basket_pairs(*shop, count=3)) == bag(
        [(1, 1, 2, 1), (2, 1, 5, 1), (3, 2, 6, 1)]
    )


@pytest.mark.parametrize(
    ("job", "key", "scans"),
    [
        (orders.order_lines, "order_id", 2),
        (products.product_lookup, "product_id", 1),
    ],
)
def test_key_predicate_is_pushed_down_to_scans(shop, job, key, scans):
    assert physical_plan(job(*shop, **{key: 7})).count(f"EqualTo({key},7)") == scans


def test_expensive_orders(shop):
    assert {
        row.order_id for row in orders.order_totals(*shop).collect() if row.is_expensive
    } == {2, 7, 11, 14}


def test_period_includes_start_minute_and_end_date(shop):
    assert {
        row.order_id
        for row in orders.orders_in_period(*shop, "2024-03-15", "2024-03-25").collect()
    } == {1, 2, 3}
    assert (
        orders.orders_in_period(*shop, "2024-03-15 14:30", "2024-03-20 16:45").count()
        == 1
    )


@pytest.mark.parametrize(
    "bound",
    [
        "2024-3-1",
        "2024-03-01T10:00",
        "2024-03-01 10:00:00",
        "2024-02-30",
        "2024-03-01\n",
    ],
)
def test_period_rejects_invalid_bounds(bound):
    with pytest.raises(ValueError):
        Period.parse("2024-01-01", bound)


def test_view_keeps_archived_months_and_recovers_from_interrupted_refresh(
    spark, tables, output
):
    initial_rows = bag(
        views.monthly_revenue_view(
            spark, tables(**make_shop_tables(ORDERS[:5])), output
        )
    )
    without_march_dir = tables(**make_shop_tables(ORDERS[3:]))
    with stopped_at_commit():
        views.monthly_revenue_view(spark, without_march_dir, output)
    assert bag(stored_table(spark, output, "monthly_revenue")) == initial_rows

    refreshed_rows = views.monthly_revenue_view(
        spark, without_march_dir, output
    ).collect()
    assert sum(row.revenue for row in refreshed_rows) == Decimal("9818.66")
    assert {row.order_month for row in refreshed_rows if row.refresh_no == 1} == {
        "2024-03"
    }


def test_top_products_are_cached_until_ttl_expires(spark, tables, output):
    def get_top_product(data_dir, seconds):
        top_df = views.stored_top_products(
            spark, data_dir, output, count=1, now=NOON + timedelta(seconds=seconds)
        )
        return top_df.first().product_id

    old_dir = tables(**make_shop_tables(ORDERS[:1]))
    new_dir = tables(**make_shop_tables())
    assert [
        get_top_product(old_dir, 0),
        get_top_product(new_dir, 60),
        get_top_product(new_dir, 61),
    ] == [5, 5, 6]


def test_clustered_files_contain_contiguous_sorted_ranges(spark, odd_dir, output):
    def sort_key(row):
        age = datetime.max - row.created_at if row.created_at else timedelta.max
        return row.user_id is None, row.user_id, age, -row.order_id

    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    rows = sorted(
        orders.clustered_orders(no_coalesce_session, odd_dir, output).collect(),
        key=sort_key,
    )

    assert bag(row[:4] for row in rows) == bag(
        map(vars, records(odd_dir, "shop_orders"))
    )
    indices_per_file = [
        [row.row_in_file for row in group]
        for _, group in groupby(rows, lambda row: row.file_name)
    ]
    assert len(indices_per_file) > 1 and all(
        indices == list(range(len(indices))) for indices in indices_per_file
    )
    assert "EqualTo(user_id,7)" in physical_plan(
        Store(spark, output).read("orders").filter("user_id = 7")
    )


def test_award_amounts_and_error_precedence(spark, tables):
    cases = [
        ("5000", "10", None, "66000"),
        ("0.01", "1", None, "0.1212"),
        ("5000", None, None, None),
        (None, "130.5", -20003, None),
        ("0", "130", -20001, None),
        ("0", "10", -20002, None),
        (None, None, -20002, None),
    ]
    rows = [
        [
            employee_id,
            *(Decimal(value) if isinstance(value, str) else value for value in case),
        ]
        for employee_id, case in enumerate(cases)
    ]
    assert bag(payroll_awards(spark, tables(payroll=[row[:3] for row in rows]))) == bag(
        rows
    )
