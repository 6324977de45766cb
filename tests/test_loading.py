"""Test the loading, migration and export jobs. The malformed CSV records used here are synthetic."""

import json
import sqlite3
from collections import Counter
from datetime import datetime
from decimal import Decimal
from itertools import product
from pathlib import Path
from statistics import correlation, mean

import pytest

from ledgerlens.plans.loading.bulk import delete_first_n, random_table
from ledgerlens.plans.loading.csv_tables import (
    csv_export,
    csv_import,
    csv_records_import,
)
from ledgerlens.plans.loading.exports import insert_statements
from ledgerlens.plans.loading.migrations import (
    shop_checked_load,
    shop_document_migration,
    shop_integrity_report,
    shop_keyvalue_migration,
)
from ledgerlens.schemas import CATEGORIES, SHOP_ENTITIES, TYPED_SHOP_ENTITIES
from ledgerlens.sources.csv_files import read_csv, write_csv
from ledgerlens.sources.store import Store
from tests import models
from tests.support import bag, records


def make_raw_records(**sources):
    raw_records = [
        (source, text) for source, body in sources.items() for text in ["header", *body]
    ]
    return [(record_no, *record) for record_no, record in enumerate(raw_records)]


def read_table_text(store, name):
    return "".join(
        file.read_text()
        for folder in store.folders(name)
        for file in Path(folder).glob("part-*")
    )


def test_checked_load_matches_reference(spark, data_dir, output):
    outcomes, loaded = models.load_csv_records(
        records(data_dir, "shop_csv_records"), relational=True
    )
    assert bag(shop_checked_load(spark, data_dir, output)) == bag(outcomes)

    store = Store(spark, output)
    for entity in SHOP_ENTITIES:
        assert bag(store.read(entity.table)) == bag(loaded[entity.name].values())
        assert store.properties["row_counts"][entity.table] == len(loaded[entity.name])
    texts = {
        record.record_no: record.record_text
        for record in records(data_dir, "shop_csv_records")
    }
    assert bag(store.read("rejected")) == bag(
        (record_no, source, texts[record_no], status)
        for record_no, source, _, status in outcomes
        if status != "loaded"
    )


def test_document_migration_matches_reference(spark, data_dir, output):
    _, loaded = models.load_csv_records(
        records(data_dir, "shop_csv_records"), relational=False
    )
    result_rows = shop_document_migration(spark, data_dir, output).collect()

    store = Store(spark, output)
    for entity in SHOP_ENTITIES:
        lines = read_table_text(store, entity.collection).split("\n")[:-1]
        documents = [json.loads(line, parse_float=Decimal) for line in lines]
        fields = store.read(entity.collection).columns
        expected = list(loaded[entity.name].values())
        assert bag(
            [document.get(field) for field in fields] for document in documents
        ) == bag(expected)
        assert bag(
            [row[field] for field in fields]
            for row in result_rows
            if row[0] == entity.collection
        ) == bag(
            [float(value) if isinstance(value, Decimal) else value for value in row]
            for row in expected
        )


def test_integrity_report_matches_reference(spark, data_dir):
    _, loaded = models.load_csv_records(
        records(data_dir, "shop_csv_records"), relational=False
    )
    totals = Counter()
    for _, order_id, _, quantity, price in loaded["order_items"].values():
        totals[order_id] += (quantity or 0) * (price or 0)
    assert dict(shop_integrity_report(spark, data_dir).collect()) == {
        **{entity.name: len(loaded[entity.name]) for entity in SHOP_ENTITIES},
        "invalid_orders": sum(
            order[1] not in loaded["users"] for order in loaded["orders"].values()
        ),
        "expensive_orders": sum(
            totals[order_id] > 1000 for order_id in loaded["orders"]
        ),
    }


def test_expensive_order_count_uses_exact_totals(spark, tables):
    lines = [
        *["1,1,0.1"] * 3,
        "1,1,999.7",
        "2,1,1000.000000000000000001",
        "3,9223372036854775807,0.5",
        "3,-9223372036854775807,0.5",
        "4,1," + "9" * 60,
        "5,1,1000." + "0" * 1200 + "1",
        "6,3," + "3" * 60 + "." + "3" * 60,
        "6,1,-" + "9" * 56 + "8999." + "9" * 60,
        "7,-1,-1000.0000000000000000001",
        "8,1000000000000,0.000000001000000000001",
    ]
    items = [f"{item_id},{line[0]},1{line[1:]}" for item_id, line in enumerate(lines)]
    data_dir = tables(
        shop_csv_records=make_raw_records(
            orders=[f"{key},,," for key in range(9)], order_items=items
        )
    )
    report = dict(shop_integrity_report(spark, data_dir).collect())
    assert (report["order_items"], report["users"], report["expensive_orders"]) == (
        13,
        0,
        5,
    )


def test_keyvalue_migration_overwrites_previous_export_and_preserves_long_fields(
    spark, tables, output
):
    long_name = 'a "b", ' * 20_000
    escaped_name = long_name.replace('"', '""')
    shop_keyvalue_migration(
        spark, tables(shop_csv_records=make_raw_records(users=["1,a,b,c"])), output
    )
    data_dir = tables(
        shop_csv_records=make_raw_records(
            categories=["007,first", f'007,"{escaped_name}"', '8,"cut']
        )
    )
    assert bag(shop_keyvalue_migration(spark, data_dir, output)) == bag(
        [("category:007", "category_id", "007"), ("category:007", "name", long_name)]
    )
    counts = Store(spark, output).properties["row_counts"]
    assert counts == {
        "user": 0,
        "category": 1,
        "product": 0,
        "order": 0,
        "order_item": 0,
        "rejected": 1,
    }


def test_csv_round_trip_preserves_special_characters(spark, output):
    alphabet = ['"', ",", "\\", "\n", "\r", " ", "\0", "#", "\ufeff", "я"]
    names = [
        "".join(chars)
        for length in range(4)
        for chars in product(alphabet, repeat=length)
    ]
    rows = list(enumerate([*names, "null", "x" * 100_000]))
    write_csv(spark.createDataFrame(rows, CATEGORIES.schema), output)
    assert bag(read_csv(spark, output, CATEGORIES.schema)) == bag(rows)


def test_csv_import_of_exported_tables_is_idempotent(spark, odd_dir, tmp_path, output):
    def normalize_csv_value(column, value):
        if isinstance(value, datetime):
            return value.replace(microsecond=0)
        return value or "" if column in ("name", "status") else value

    csv_export(spark, odd_dir, str(tmp_path / "csv"))
    for _ in range(2):
        csv_import(spark, str(tmp_path / "csv"), output)
    for entity in TYPED_SHOP_ENTITIES:
        assert bag(Store(spark, output).read(entity.table)) == bag(
            [normalize_csv_value(*field) for field in vars(row).items()]
            for row in records(odd_dir, entity.table)
        )


def test_csv_records_import_matches_sequential_parser(spark, data_dir, output):
    expected = list(models.parse_csv_records(records(data_dir, "shop_csv_lines")))
    assert bag(csv_records_import(spark, data_dir, output)) == bag(expected)
    counts = Counter(
        (source, is_malformed) for _, source, _, _, is_malformed in expected
    )
    assert Store(spark, output).properties["record_counts"] == {
        entity.name: {
            "sound": counts[entity.name, False],
            "damaged": counts[entity.name, True],
        }
        for entity in SHOP_ENTITIES
    }


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_lines_do_not_corrupt_subsequent_records(
    spark, tmp_path, output, tiny_slices, line_end
):
    valid_records = ['"2","two\n\nbreaks"', "3,plain", '"5\n","""both""\n"']
    body = ['4","stray"', '"1","cut', *valid_records, "", '"6","x"y"'] * 5 + [
        '7,"open at the end of the file'
    ]
    for entity in SHOP_ENTITIES:
        (tmp_path / f"{entity.name}.csv").mkdir()
    for name in ("a", "b"):
        (tmp_path / "categories.csv" / name).write_text(
            "\n".join(["id,name", 'x"', *body, ""]), newline=line_end
        )
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", 150)

    imported_rows = sorted(
        csv_records_import(small_partition_session, str(tmp_path), output).collect()
    )
    expected = [(text, text not in valid_records) for text in ['x"', *body] * 2 if text]
    assert [(row.record_text, row.damaged) for row in imported_rows] == [
        ("id,name", False),
        *expected,
    ]


def test_insert_statements_recreate_student_rows(spark, odd_dir, output):
    insert_statements(spark, odd_dir, output)
    connection = sqlite3.connect(":memory:")
    connection.execute("CREATE TABLE STUDENTS (id, group_id, name)")
    connection.executescript(read_table_text(Store(spark, output), "statements"))
    students = [
        row for row in records(odd_dir, "roster_rows") if row.entity == "STUDENT"
    ]
    assert bag(connection.execute("SELECT * FROM STUDENTS")) == bag(
        (s.row_id, s.group_id, s.name) for s in students
    )
    connection.close()


def test_insert_statement_for_single_student(spark, tables):
    data_dir = tables(roster_rows=[(-1, "STUDENT", None, "O'Hara"), (2, "GROUP")])
    statement = insert_statements(spark, data_dir, row_id=-1).first().insert_sql
    assert (
        statement
        == "INSERT INTO STUDENTS (id, group_id, name) VALUES (-1, NULL, 'O''Hara');"
    )
    with pytest.raises(LookupError, match="not found"):
        insert_statements(spark, data_dir, row_id=2)


def test_random_table_is_uniform_and_deterministic_per_seed(spark, small_dir):
    rows = sorted(random_table(spark, small_dir).collect())
    ids, values = zip(*rows)
    assert ids == tuple(range(1, 10_001))
    assert 0 <= min(values) and max(values) <= 500_000
    assert mean(values) == pytest.approx(250_000, rel=0.03)
    assert mean(value % 2 for value in values) == pytest.approx(0.5, abs=0.03)
    assert all(
        800 <= count <= 1200
        for count in Counter(value * 10 // 500_001 for value in values).values()
    )
    assert abs(correlation(ids, values)) < 0.05
    assert (
        bag(random_table(spark, small_dir))
        == bag(rows)
        != bag(random_table(spark, small_dir, seed=1))
    )


def test_delete_first_n_is_idempotent_per_run_id(spark, tables, output):
    items = [(item_id, 1, 2, 3, Decimal("4.50")) for item_id in (5, -1, 3)]
    data_dir = tables(shop_order_items=items)
    for _ in range(2):
        assert dict(delete_first_n(spark, data_dir, output, count=2).collect()) == {
            -1: True,
            3: True,
            5: False,
        }
        assert bag(Store(spark, output).read("order_items")) == bag(items[:1])

    assert all(
        row.deleted
        for row in delete_first_n(spark, data_dir, output, count=2, run_id=2).collect()
    )
    store = Store(spark, output)
    assert store.properties["deleted_rows"] == 1
    assert store.read("order_items").columns == [
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "price",
    ]
