"""Tests for jobs against hand-computed results for small datasets."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from ledgerlens.plans import discover_jobs
from tests.support import bag, write_tables

NEW_YEAR = datetime(1970, 1, 1, 0, 1, 40, 900_000)
START = datetime(2024, 3, 15, 14, 30)
MAY = datetime(2024, 5, 1)
OCTOBER = datetime(2024, 10, 1)
HOUR = timedelta(hours=1)
LOW, HIGH = Decimal("2.50"), Decimal("4.00")
ID = ("ID", "NUMBER", 22, 10, 0, "N")
NOTE = ("NOTE", "VARCHAR2", 80, None, None, "Y")

TABLES = {
    "shop_categories": [(1, "tea")],
    "shop_products": [
        (1, "green", 1, HIGH),
        (2, "black", 1, LOW),
        (3, "stray", 9, LOW),
        (4, None, None, None),
    ],
    "shop_orders": [
        (1, 7, MAY, "paid"),
        (2, 7, MAY, "Paid"),
        (3, 7),
        (4, 8, START, "paid"),
        (5, None, OCTOBER, "paid"),
    ],
    "shop_order_items": [
        (1, 1, 1, 2, LOW),
        (2, 2, 1, -3, HIGH),
        (3, 2, 2),
        (4, 4, 1, 0, LOW),
        (5, 4, 99, 1),
        (6, 66, 3),
    ],
    "shop_csv_records": [
        (record_number, "categories", text)
        for record_number, text in enumerate(
            ["id,name", "1,a", "1,b", "1,A", "2,x", '"2","x"', "02,y", "2,too,many"]
        )
    ],
    "stock_ops": [(1, "BUY", 2), (2, "SET", 2), (3, "?", 50)],
    "roster_rows": [
        (1, "GROUP", None, "red", 3),
        (2, "GROUP", None, "blue"),
        (5, "STUDENT", 1),
        (6, "STUDENT", 5),
    ],
    "roster_changes": [
        (1, "GROUP", "INSERT", 2, None, "red"),
        (2, "GROUP", "UPDATE", 1, None, "red"),
        (3, "GROUP", "INSERT", 3, None, "Red"),
        (4, "GROUP", "INSERT", 3, None, "Red"),
        (5, "GROUP", "INSERT", None, None, "Red"),
        (6, "STUDENT", "INSERT"),
        (7, "STUDENT", "DELETE", 40),
    ],
    "roster_audit": [
        (3, "STUDENT", "INSERT", START, "ann", None, None, None, None, 5, 2, "Lev"),
        (1, "STUDENT", "UPDATE", MAY, "ann", 5, 2, "Lev", None, 5, 1, "Lev"),
        (2, "STUDENT", "UPDATE", MAY, "ann", 5, 1, "Lev", None, 6, 1, "Lev"),
        (4, "GROUP", "DELETE", OCTOBER, "ann", 6),
    ],
    "schema_objects": [
        (1, "DEV", "app", "TABLE", "T", [ID, NOTE, ("AT", "DATE", 7, None, None, "Y")]),
        (
            1,
            "PROD",
            "APP",
            "TABLE",
            "T",
            [(*ID[:3], 5, 0, None), (*NOTE[:5], "N")],
            [("PK", "P", [], None, None)],
        ),
        (1, "DEV", "APP", "INDEX", "SYS_1"),
        (1, "DEV", "App", "INDEX", "SYS"),
        (1, "PROD", "APP", "FUNCTION", "T"),
        (1, "PROD", "APP", "VIEW", "V"),
    ],
    "task_queue": [
        (1, "q", "", MAY, MAY + 2 * HOUR),
        (2, "q", "", MAY + HOUR / 2, MAY - HOUR),
        (3, "q", "", MAY),
    ],
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("examples"), **TABLES)


def test_synthetic_order_timestamps_decrease_by_one_minute(spark, example_dir):
    orders_df = discover_jobs()["synthetic_orders"](spark, example_dir).filter(
        "order_id IN (0, 1, 199, 50000, 50001)"
    )
    timestamps = (
        datetime(2025, 6, 30, 23, 59),
        datetime(2025, 6, 30, 20, 41),
        datetime(2025, 5, 27, 6, 40),
    )
    assert bag(orders_df) == bag(
        zip((1, 199, 50_000), (2, 100, 1), timestamps, ["completed"] * 3)
    )


def test_key_value_indexes_contain_expected_entries(spark, tables):
    data_dir = tables(
        shop_products=[(1, "green", 3, None)],
        shop_orders=[(5, 7, NEW_YEAR), (6, 7)],
        shop_order_items=[(8, 5, 1, 2, LOW), (9, 5, 1, 1, None)],
    )
    assert bag(discover_jobs()["shop_keyvalue_indexes"](spark, data_dir)) == bag(
        [
            ("products:by_price", 1, 0),
            ("category:3:products", 1, 0),
            ("products:by_sales", 1, 3),
            ("products:by_revenue", 1, 5),
            ("orders:by_time", 5, 100),
            ("user:7:orders", 5, 0),
            ("user:7:orders", 6, 1),
            ("order:5:items", 8, None),
            ("order:5:items", 9, None),
            ("user:7:purchased", 1, None),
        ]
    )
