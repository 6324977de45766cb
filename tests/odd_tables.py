"""Generators for small random tables with nulls, ties, duplicates, orphaned foreign keys and one hot key each.

All names, messages and malformed records are synthetic test data.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "Чай",
    "O'Hara",
    'say "hi", then',
    "back\\slash",
    "two\nlines",
    "𝒳",
    "￮",
]
PRICES = [
    None,
    *map(
        Decimal,
        ["0", "0.01", "49.99", "50", "50", "333.33", "1000", "1000.01", "99999999.99"],
    ),
]
ORDER_TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 15, 14, 29, 59, 999_999),
    datetime(2024, 3, 15, 14, 30),
    datetime(2024, 7, 20),
    datetime(2024, 9, 30, 23, 59, 59),
    datetime(2024, 10, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 5, 1, 8),
]
WAREHOUSES = ["Main", "main", "Main ", "Юг", "", None]


def generate_edge_case_tables(seed):
    rng = Random(seed)
    return {
        **shop(rng),
        **generate_roster(rng),
        "shop_csv_records": generate_csv_records(rng),
        "stock_ops": stock_ops(rng),
        "roster_audit": roster_audit(rng),
        "schema_objects": schema_objects(rng),
        "api_requests": api_requests(rng),
        "task_queue": task_queue(rng),
        "shop_csv_lines": generate_csv_lines(rng),
    }


def shop(rng):
    choice = rng.choice
    return {
        "shop_categories": [
            (category_id, choice([None, "Toys", "toys", "Toys", "Чай"]))
            for category_id in range(7)
        ],
        "shop_products": [
            (product_id, choice(TEXTS), _key(rng, 8), choice(PRICES))
            for product_id in range(-1, 40)
        ],
        "shop_orders": [
            (
                order_id,
                _key(rng, 30),
                choice(ORDER_TIMES),
                choice([None, "", "shipped", "Shipped", "cancelled"]),
            )
            for order_id in range(120)
        ],
        "shop_order_items": [
            (
                item_id,
                _key(rng, 130),
                _key(rng, choice([2, 45])),
                choice([None, -3, 0, 1, 2, 2**31 - 1]),
                choice(PRICES),
            )
            for item_id in range(800)
        ],
    }


def generate_roster(rng, statements=400, groups=12, students=30, names=10):
    choice = rng.choice
    group_names = [None, *(f"group {i}" for i in range(names))]
    rows = [
        (row_id, "GROUP", None, choice(group_names), choice([None, -2, 0, 1, 5]))
        for row_id in range(1, groups, 2)
    ]
    rows += [
        (row_id, "STUDENT", _key(rng, groups), choice(TEXTS), None)
        for row_id in range(1, students, 2)
    ]
    changes = []
    for seq in rng.sample(range(-50, 3 * statements), statements):
        op = choice(["INSERT"] * 4 + ["UPDATE"] * 4 + ["DELETE"] * 2 + ["update"])
        if rng.random() < 0.4:
            values = (
                "GROUP",
                op,
                _key(rng, groups),
                None,
                choice(group_names),
                choice([None, -1, 0, 3]),
            )
        else:
            entity = choice(["STUDENT"] * 15 + ["student"])
            values = (
                entity,
                op,
                _key(rng, students),
                _key(rng, groups + 2),
                choice(TEXTS),
                None,
            )
        changes.append(
            (
                seq,
                *values,
                choice(["ann", "bob"]),
                datetime(2025, 7, 1) + timedelta(seconds=seq),
            )
        )
    return {"roster_rows": rows, "roster_changes": changes}


def roster_audit(rng):
    def random_row_image(row_id):
        return row_id, rng.choice([None, 1]), rng.choice([None, "a", "a "]), None

    rows = []
    for audit_id in rng.sample(range(1000), 200):
        row_id = _key(rng, 30)
        old_id, new_id = rng.choice(
            [(row_id, row_id), (None, row_id), (row_id, None), (row_id, _key(rng, 30))]
        )
        changed_at = datetime(2025, 6, 15, 12) + timedelta(minutes=rng.randint(-4, 4))
        entity = rng.choice(["GROUP", *["STUDENT"] * 5])
        rows.append(
            (
                audit_id,
                entity,
                "UPDATE",
                changed_at,
                "ann",
                *random_row_image(old_id),
                *random_row_image(new_id),
            )
        )
    return rows


def stock_ops(
    rng,
    size=500,
    ops=("SET", "TRANSFER", "TRANSFER", "BUY", "BUY", "BUY", "BUY", "buy"),
):
    choice = rng.choice
    rows = [
        (
            op_id,
            choice(ops),
            choice([1, 1, 1, 1, 2, 3, 99]),
            choice(WAREHOUSES),
            choice(WAREHOUSES),
            choice([None, -2, 0, 1, 1, 2, 3, 9]),
            choice([None, "ann"]),
            datetime(2025, 5, 1) + timedelta(hours=rng.randint(-60, 10)),
        )
        for op_id in range(size)
    ]
    return _shuffle_with_duplicates(rng, rows)


def api_requests(rng, size=500):
    rows = []
    for request_id in rng.sample(range(10 * size), size):
        offset = rng.choice([0, 3600, 7200 + 25]) + rng.randint(-20, 20)
        event_time = datetime(2024, 3, 10, 2) + timedelta(
            seconds=offset, microseconds=rng.choice([0, 0, 1, 999, 1000])
        )
        delay = timedelta(seconds=rng.choice([-5, 0, 0, 1, 30, 600, 600.000001, 3600]))
        rows.append(
            (
                request_id,
                rng.choice(["hot", "hot", "hot", "", "u", "U", "u "]),
                event_time,
                event_time + delay,
            )
        )
    return _shuffle_with_duplicates(rng, rows)


def task_queue(rng):
    choice = rng.choice

    def sample_fields(**fields):
        return {name: value for name, value in fields.items() if rng.random() < 0.9}

    def random_value():
        return choice([*TEXTS, *TEXTS, 7, True, [], {}])

    rows = []
    for i in range(300):
        payload = sample_fields(
            to=random_value(),
            subject=random_value(),
            body=random_value(),
            level=random_value(),
            message=random_value(),
            To=1,
        )
        task_type = choice(["email", "log"] * 4 + ["Email", random_value()])
        task = sample_fields(
            id=random_value(),
            type=task_type,
            payload=choice([payload] * 5 + [random_value()]),
        )
        text = json.dumps(task, ensure_ascii=choice([True, False]))
        malformed = [
            text[:-1],
            f"{text}}}",
            f"{text},{text}",
            f"[{text}]",
            f"{text}]",
            "null",
            "",
        ]
        pushed_at = datetime(2024, 3, 10, 1) + timedelta(minutes=30 * rng.randint(0, 8))
        popped_at = choice(
            [None, pushed_at + timedelta(minutes=choice([-90, 0, 30, 200]))]
        )
        rows.append(
            (
                i,
                choice(["q", "q", "Q"]),
                choice([text] * 12 + [f" {text}\n"] + malformed),
                pushed_at,
                popped_at,
            )
        )
    return rows


def generate_csv_records(rng):
    choice = rng.choice

    def random_int():
        edge_cases = [
            "007",
            "+7",
            "-1",
            " 7",
            "7.0",
            "٧",
            "7\n",
            "2147483648",
            "9" * 19,
        ]
        return choice([str(_key(rng, 25) or "")] * 30 + edge_cases)

    def random_price():
        edge_cases = ["99999999.995", "", "1.", ".5", "1e3", "1,5"]
        return choice(
            ["600.5", "0.005", "+001.50", "-3", "99999999.994"] * 3 + edge_cases
        )

    def random_timestamp():
        return choice(
            ["2024-03-10 02:30:00"] * 9
            + ["", "2023-02-29 00:00:00", "2024-01-01", "2024-01-01 24:00:00"]
        )

    def random_text():
        return choice(TEXTS[1:])

    field_generators = {
        "users": [random_int, random_text, random_text, random_timestamp],
        "categories": [random_int, random_text],
        "products": [random_int, random_text, random_int, random_price],
        "orders": [random_int, random_int, random_timestamp, random_text],
        "order_items": [random_int, random_int, random_int, random_int, random_price],
    }
    rows = []
    for record_no in rng.sample(range(5000), 500):
        source = choice(list(field_generators))
        fields = [generate() for generate in field_generators[source]]
        quoted = ",".join('"' + field.replace('"', '""') + '"' for field in fields)
        malformed = [
            ",".join(fields),
            quoted[:-1],
            quoted[1:],
            quoted + ",",
            quoted + "x",
            quoted + "\n",
            "",
        ]
        rows.append((record_no, source, choice([quoted] * 25 + malformed)))
    return rows


def generate_csv_lines(rng):
    """Generate short, quote-heavy lines, so that many can parse as either the end or the start of a record."""
    rows = []
    for line_no in rng.sample(range(-100, 5000), 2500):
        text = "".join(
            rng.choices(
                ['"', ",", "a", "\r", '","'], [6, 3, 2, 1, 2], k=rng.randint(0, 4)
            )
        )
        rows.append(
            (
                line_no,
                rng.choice(
                    ["categories"] * 4 + ["users", "users", "order_items", "other"]
                ),
                text,
            )
        )
    return rows


def schema_objects(rng):
    """Generate objects for six DEV/PROD schema pairs.

    Pair 0 is large, 1 and 2 may have foreign key cycles, 4 is DEV-only and 5 is PROD-only.
    """
    rows = []
    for pair_id, size in enumerate([40, 8, 8, 5, 3, 3]):
        for env in {4: ["DEV"], 5: ["PROD"]}.get(pair_id, ["DEV", "PROD"]):
            owner = f"app_{env}"
            objects = [
                *_generate_table_objects(rng, owner, size, pair_id in (1, 2)),
                *_generate_other_objects(rng, owner, size),
            ]
            rows += [(pair_id, env, owner, *values) for values in objects]
    return rows


def _generate_table_objects(rng, owner, size, allow_forward_refs):
    choice = rng.choice

    def random_column():
        name = choice(["ID", "id", "ИМЯ"])
        data_type = choice(["NUMBER", "NUMBER", "VARCHAR2", "NCHAR", "DATE", None])
        sizes = choice([None, 22, 22, 50]), choice([None, 10]), choice([None, -1, 0, 2])
        return name, data_type, *sizes, choice(["Y", "Y", "N", None])

    def random_foreign_key(parents):
        target = choice([None, *(f"SYS_C{parent}" for parent in parents)])
        return (
            choice(["FK", None]),
            "R",
            _generate_column_names(rng),
            choice([owner] * 6 + ["other", None]),
            target,
        )

    for table_id in rng.sample(range(size), size * 4 // 5):
        constraints = [
            (
                f"SYS_C{table_id}",
                choice("PPU"),
                _generate_column_names(rng),
                None,
                None,
            ),
            (
                choice(["SYS", "PK", None]),
                choice("PC"),
                _generate_column_names(rng),
                None,
                None,
            ),
            *(
                random_foreign_key(range(size if allow_forward_refs else table_id + 1))
                for _ in range(3)
            ),
        ]
        yield "TABLE", f"T{table_id}", _random_list_or_null(rng, random_column), choice(
            [None] + [constraints] * 12
        )


def _generate_other_objects(rng, owner, size):
    choice = rng.choice
    for name in rng.sample(["SYS", "SYSX", "SYS_1", "sys_1", "I 1", "И", "T1"], 4):
        table = choice([None, f"T{rng.randrange(size)}"])
        yield "INDEX", name, None, None, table, choice(
            ["UNIQUE", "unique", None]
        ), _generate_column_names(rng)
        source = choice(
            [None, f'CREATE NONEDITIONABLE EDITIONABLE "{owner.upper()}"."{owner}".x;']
        )
        yield choice(
            ["PACKAGE", "PROCEDURE", "FUNCTION", "VIEW"]
        ), name, None, None, None, None, None, source


def _generate_column_names(rng):
    return _random_list_or_null(rng, lambda: rng.choice(["A", "b c", None]))


def _random_list_or_null(rng, generate_item):
    return (
        [generate_item() for _ in range(rng.randint(0, 3))]
        if rng.random() < 0.9
        else None
    )


def _key(rng, size):
    """Return a skewed random key: 1 about a third of the time, and occasionally null."""
    return rng.choices([1, None, rng.randint(0, size)], [7, 1, 12])[0]


def _shuffle_with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))
