from collections import defaultdict
from pathlib import Path
from random import Random
from string import ascii_uppercase
from unittest.mock import patch

import pytest

from ledgerlens.operators import catalog, graphs, paths
from ledgerlens.plans import get_reference_sql
from ledgerlens.plans.catalog.dependencies import (
    dependency_cycles,
    dependency_impact,
    dependency_order,
    foreign_key_edges,
)
from ledgerlens.plans.catalog.sync import (
    schema_definition_drift,
    schema_sync_plan,
    schema_sync_preflight,
    schema_sync_script,
)
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import read_table
from tests.models import shortest_paths
from tests.support import (
    assert_matches_sql,
    bag,
    counted_jobs,
    physical_plan,
    records,
    written_plans,
)

ID_COLUMN = ("ID", "NUMBER", 22, 10, 0, "N")


def table(pair_id, side, name, parents=(), columns=()):
    constraints = [(f"PK_{name}", "P", ["ID"], None, None)]
    constraints += [
        (f"FK_{name}_{parent}", "R", ["ID"], side, f"PK_{parent}") for parent in parents
    ]
    return pair_id, side, side, "TABLE", name, [ID_COLUMN, *columns], constraints


def index(side, name, table_name):
    return 1, side, side, "INDEX", name, None, None, table_name, "NONUNIQUE", ["ID"]


def make_routine(object_type, name, side="DEV"):
    return (
        1,
        side,
        side,
        object_type,
        name,
        *[None] * 5,
        f'CREATE EDITIONABLE {object_type} "DEV"."{name}" AS END;',
    )


UNIVERSITY_OBJECTS = [
    *(table(1, side, "DEPARTMENTS") for side in ("DEV", "PROD")),
    *(table(1, side, "COURSES", ["DEPARTMENTS"]) for side in ("DEV", "PROD")),
    table(
        1,
        "DEV",
        "STUDENTS",
        ["DEPARTMENTS"],
        [("EMAIL", "VARCHAR2", 100, None, None, "Y")],
    ),
    table(1, "PROD", "STUDENTS", ["DEPARTMENTS"]),
    table(
        1,
        "DEV",
        "ENROLLMENTS",
        ["STUDENTS", "COURSES"],
        [("GRADE", "VARCHAR2", 2, None, None, "Y")],
    ),
    table(
        1,
        "PROD",
        "ENROLLMENTS",
        ["STUDENTS", "COURSES"],
        [("GRADE", "VARCHAR2", 1, None, None, "Y")],
    ),
    table(1, "DEV", "INSTRUCTORS", ["DEPARTMENTS"]),
    table(1, "PROD", "LEGACY"),
    index("DEV", "BY_EMAIL", "STUDENTS"),
    index("PROD", "BY_LEGACY", "LEGACY"),
    make_routine("PACKAGE", "CAMPUS"),
    make_routine("PROCEDURE", "HEAD_COUNT"),
    make_routine("FUNCTION", "EMAIL_OF"),
    make_routine("FUNCTION", "RETIRED", "PROD"),
    table(2, "DEV", "HEN", ["EGG"]),
    table(2, "DEV", "EGG", ["HEN"]),
    *(table(3, side, "IN_STEP", ["IN_STEP"]) for side in ("DEV", "PROD")),
]


def generate_complex_dependency_schemas():
    """Generate schemas covering bridged cycles, tied shortest cycles, a diamond with a shortcut, and random graphs."""
    rng = Random(4)
    topologies = [
        {"A": "B", "B": "C", "C": "BD", "D": "E", "E": "F", "F": "EG", "G": ""},
        {"A": "CB", "B": "E", "C": "D", "D": "A", "E": "A"},
        {"A": "BCE", "B": "D", "C": "D", "D": "E", "E": "", "F": ""},
        *(
            {
                name: rng.sample(ascii_uppercase, rng.randint(0, 3))
                for name in ascii_uppercase
            }
            for _ in range(12)
        ),
    ]
    return [
        table(pair_id, "DEV", *node)
        for pair_id, topology in enumerate(topologies)
        for node in topology.items()
    ]


def assert_graph_jobs_match_reference(spark, data_dir):
    edges = defaultdict(list)
    for pair_id, *edge in foreign_key_edges(spark, data_dir).collect():
        edges[pair_id].append(edge)
    dev_tables = [
        row
        for row in records(data_dir, "schema_objects")
        if (row.side, row.object_type) == ("DEV", "TABLE")
    ]

    expected_impact = []
    cycles_by_pair = defaultdict(list)
    for pair_id, name in ((row.pair_id, row.object_name) for row in dev_tables):
        dependent_paths = shortest_paths([edge[::-1] for edge in edges[pair_id]], name)
        distances = [
            len(path) - 1 for target, path in dependent_paths.items() if target != name
        ]
        expected_impact.append(
            (
                pair_id,
                name,
                distances.count(1),
                len(distances),
                max(distances, default=0),
            )
        )
        if name in dependent_paths:
            cycles_by_pair[pair_id].append(shortest_paths(edges[pair_id], name)[name])

    assert bag(dependency_impact(spark, data_dir)) == bag(expected_impact)
    assert bag(dependency_cycles(spark, data_dir)) == bag(
        (
            pair_id,
            len(cycles),
            len(min(cycles)) - 1,
            "Circular dependency detected: " + " -> ".join(min(cycles)),
        )
        for pair_id, cycles in cycles_by_pair.items()
    )


def test_graph_jobs_match_reference(spark, data_dir):
    assert_graph_jobs_match_reference(spark, data_dir)


@pytest.mark.parametrize("block_rows", [10, 10_000])
def test_dependency_order_resolves_deep_chain_in_logarithmic_passes(
    spark, tables, monkeypatch, block_rows
):
    monkeypatch.setattr(graphs, "BLOCK_ROWS", block_rows)
    chain = [table(1, "DEV", f"T{i}", [f"T{i - 1}"]) for i in range(1500)]
    with patch.object(paths, "walk_keys", wraps=paths.walk_keys) as walk_keys_spy:
        last_row = (
            dependency_order(spark, tables(schema_objects=chain))
            .filter("table_name = 'T1499'")
            .first()
        )
    assert (last_row.depth, last_row.sort_order) == (
        1499,
        1500,
    ) and walk_keys_spy.call_count <= 11


def test_long_cycle_reports_full_path(spark, tables):
    names = [f"T{i:03d}" for i in range(99)]
    cyclic_tables = [
        table(1, "DEV", name, [names[i - 1]]) for i, name in enumerate(names)
    ]
    details = "Circular dependency detected: " + " -> ".join([names[0], *names[::-1]])
    assert bag(dependency_cycles(spark, tables(schema_objects=cyclic_tables))) == bag(
        [(1, 99, 99, details)]
    )


def test_schema_diff_scans_source_three_times(spark, small_dir):
    objects_df = read_table(spark, small_dir, "schema_objects")
    with written_plans() as plans:
        diff_df = catalog.with_indexed_table(
            catalog.diff_objects(objects_df, *catalog.COMPARED_TYPES)
        )
        plans.append(physical_plan(catalog.with_foreign_keys(diff_df, objects_df)))
    assert "".join(plans).count("schema_objects.parquet") == 3


def test_sync_plan_processes_each_graph_in_one_pass(spark, small_dir):
    with written_plans() as plans, counted_jobs(spark) as jobs:
        schema_sync_plan(spark, small_dir)
    assert "".join(plans).count("MapInArrow") == 1 and len(jobs) <= 32


def test_sync_plan_orders_changes_for_selected_pair(spark, tables):
    plan_df = schema_sync_plan(
        spark, tables(schema_objects=UNIVERSITY_OBJECTS), pair_id=1
    )
    assert [tuple(row)[2:] for row in plan_df.orderBy("sort_order").collect()] == [
        ("INSTRUCTORS", "MISSING", 3),
        ("STUDENTS", "DIFFERENT", 4),
        ("ENROLLMENTS", "DIFFERENT", 5),
        ("BY_EMAIL", "MISSING", 10005),
        ("CAMPUS", "MISSING", 20007),
        ("HEAD_COUNT", "MISSING", 30008),
        ("EMAIL_OF", "MISSING", 40009),
        ("LEGACY", "EXTRA_IN_PROD", 100000),
        ("BY_LEGACY", "EXTRA_IN_PROD", 110000),
        ("RETIRED", "EXTRA_IN_PROD", 140000),
    ]


def test_writes_one_sync_script_per_pair_in_execution_order(spark, tables, output):
    schema_sync_script(spark, tables(schema_objects=UNIVERSITY_OBJECTS), output)
    (folder,) = Store(spark, output).folders("scripts")
    changed, cyclic, in_sync = (
        file.read_text().splitlines()[1:]
        for file in sorted(Path(folder).glob("*/part-*"))
    )
    assert changed == [
        'CREATE TABLE "INSTRUCTORS" (',
        '  "ID" NUMBER(10) NOT NULL,',
        '  CONSTRAINT "PK_INSTRUCTORS" PRIMARY KEY ("ID"),',
        '  CONSTRAINT "FK_INSTRUCTORS_DEPARTMENTS" FOREIGN KEY ("ID") REFERENCES "DEPARTMENTS" ("ID")',
        ");",
        'ALTER TABLE "STUDENTS" ADD "EMAIL" VARCHAR2(100);',
        'ALTER TABLE "ENROLLMENTS" MODIFY "GRADE" VARCHAR2(2);',
        'CREATE INDEX "BY_EMAIL" ON "STUDENTS" ("ID");',
        'CREATE PACKAGE "CAMPUS" AS END;',
        "/",
        'CREATE PROCEDURE "HEAD_COUNT" AS END;',
        "/",
        'CREATE FUNCTION "EMAIL_OF" AS END;',
        "/",
        'DROP TABLE "LEGACY" CASCADE CONSTRAINTS;',
        'DROP FUNCTION "RETIRED";',
    ]
    assert cyclic == ["-- Circular dependency detected: EGG -> HEN -> EGG"]
    assert in_sync == []


def test_sync_script_contains_only_executable_statements(spark, tables):
    def make_dev_object(*values):
        return 1, "DEV", "DEV", *values

    def make_prod_object(*values):
        return 1, "PROD", "PROD", *values

    def make_date_columns(a_nullable, b_nullable):
        return [
            ("A", "DATE", 7, None, None, a_nullable),
            ("B", "DATE", 7, None, None, b_nullable),
        ]

    child_constraints = [
        ("UQ_CHILD", "U", ["ID"], None, None),
        ("SYS_C1", "R", ["ID"], "DEV", "UQ_PARENT"),
        ("FK_OUT", "R", ["ID"], "HR", "PK_STAFF"),
    ]
    objects = [
        make_dev_object(
            "TABLE", "PARENT", [ID_COLUMN], [("UQ_PARENT", "U", ["ID"], None, None)]
        ),
        make_prod_object("TABLE", "PARENT", [ID_COLUMN]),
        make_dev_object("TABLE", "CHILD", [ID_COLUMN], child_constraints),
        index("DEV", "UQ_CHILD", "CHILD"),
        make_dev_object("TABLE", "DATES", [*make_date_columns("Y", "N"), ID_COLUMN]),
        make_prod_object(
            "TABLE",
            "DATES",
            [*make_date_columns("N", "Y"), ("ID", "CHAR", *ID_COLUMN[2:])],
            [("UQ", "U", ["ID"], None, None)],
        ),
        index("PROD", "UQ", "DATES"),
        make_dev_object(
            "PROCEDURE",
            "P",
            *[None] * 5,
            """CREATE NONEDITIONABLE PROCEDURE "DEV"."P" AS x := 'EDITIONABLE ';""",
        ),
    ]
    statements = sorted(
        schema_sync_script(spark, tables(schema_objects=objects)).collect()
    )
    assert "\n".join(row.statement for row in statements[1:]).splitlines() == [
        'ALTER TABLE "DATES" MODIFY "A" DATE NULL;',
        'ALTER TABLE "DATES" MODIFY "B" DATE NOT NULL;',
        'ALTER TABLE "DATES" MODIFY "ID" NUMBER(10);',
        'ALTER TABLE "PARENT" ADD CONSTRAINT "UQ_PARENT" UNIQUE ("ID");',
        '-- Complete by hand: a foreign key on ("ID") points to the unknown key "HR"."PK_STAFF".',
        'CREATE TABLE "CHILD" (',
        '  "ID" NUMBER(10) NOT NULL,',
        '  CONSTRAINT "UQ_CHILD" UNIQUE ("ID"),',
        '  FOREIGN KEY ("ID") REFERENCES "PARENT" ("ID")',
        ");",
        '-- Index "UQ_CHILD" comes with the key on its columns.',
        """CREATE NONEDITIONABLE PROCEDURE "P" AS x := 'EDITIONABLE ';""",
        "/",
        '-- Drop by hand: index "UQ" serves a key of PROD.',
    ]


def test_definition_drift_ignores_system_generated_constraint_names(spark, tables):
    def make_constrained_table(side, name, *constraints):
        return 1, side, side, "TABLE", name, [ID_COLUMN], list(constraints)

    def make_view(side, name, body):
        return (
            1,
            side,
            side.lower(),
            "VIEW",
            name,
            *[None] * 5,
            body and f'CREATE VIEW "{side}".{body}',
        )

    objects = [
        *(
            make_constrained_table(
                side, "PARENT", (f"SYS_{side}", "P", ["ID"], None, None)
            )
            for side in ("DEV", "PROD")
        ),
        *(
            make_constrained_table(
                side, "CHILD", ("FK", "R", ["ID"], side, f"SYS_{side}")
            )
            for side in ("DEV", "PROD")
        ),
        table(1, "DEV", "T", ["T"], [("PRICE", "NUMBER", 22, 10, 2, "Y")]),
        table(
            1,
            "PROD",
            "T",
            [],
            [
                ("PRICE", "NUMBER", 22, 10, None, "Y"),
                ("OLD", "DATE", 7, None, None, "Y"),
            ],
        ),
        index("DEV", "SYS_I", "T"),
        index("PROD", "SYS_I", "CHILD"),
        *(make_view("DEV", name, "v") for name in ("SAME", "SPACED", "UNREAD")),
        *(
            make_view("PROD", name, body)
            for name, body in {"SAME": "v", "SPACED": "v ", "UNREAD": None}.items()
        ),
    ]
    assert bag(
        schema_definition_drift(spark, tables(schema_objects=objects)).select(
            "object_name", "aspect"
        )
    ) == bag(
        [
            ("T", "extra_columns"),
            ("T", "precision"),
            ("T", "keys"),
            ("SYS_I", "index"),
            ("SPACED", "source"),
        ]
    )


def test_preflight_reports_failures_and_blocked_dependents(spark, tables):
    def make_constrained_table(side, name, *constraints):
        return 1, side, side, "TABLE", name, [ID_COLUMN], list(constraints)

    def make_foreign_key(target, owner="DEV"):
        return f"FK_{target}", "R", ["ID"], owner, target

    objects = [
        make_constrained_table(
            "DEV",
            "OUTSIDE",
            ("PK_OUTSIDE", "P", ["ID"], None, None),
            make_foreign_key("PK_OUTSIDE", owner="HR"),
        ),
        *(
            table(
                1, "DEV", f"CHAIN{depth}", [f"CHAIN{depth - 1}" if depth else "OUTSIDE"]
            )
            for depth in range(30)
        ),
        *(table(1, side, "SHARED", ["OUTSIDE"]) for side in ("DEV", "PROD")),
        table(1, "DEV", "BEHIND_SHARED", ["SHARED"]),
        *(
            table(1, "DEV", name, parents)
            for name, parents in {"HEN": ["EGG"], "EGG": ["HEN", "EGG"]}.items()
        ),
        make_constrained_table(
            "DEV", "OWN_UNIQUE", ("UQ", "U", ["ID"], None, None), make_foreign_key("UQ")
        ),
        *(
            make_constrained_table(
                side, "NAMELESS", ("PK_NAMELESS", "P", [None], None, None)
            )
            for side in ("DEV", "PROD")
        ),
        table(1, "DEV", "KEYLESS"),
        make_constrained_table("PROD", "KEYLESS", ("CHECK", "C", ["ID"], None, None)),
        *(
            table(1, "DEV", f"NEEDS_{parent}", [parent])
            for parent in ("NAMELESS", "KEYLESS")
        ),
        index("PROD", "SYS_C1", "SHARED"),
        *(
            index("DEV", f"ON_{name}", name)
            for name in ("SHARED", "OUTSIDE", "KEYLESS", "OWN_UNIQUE")
        ),
        index("DEV", "SYS_C2", "OUTSIDE"),
        make_routine("PACKAGE", "FINE"),
        (1, "DEV", "DEV", "FUNCTION", "UNREAD"),
        (
            1,
            "DEV",
            "DEV",
            "PROCEDURE",
            "HEN",
            *[None] * 5,
            "CREATE NONEDITIONABLE PROCEDURE",
        ),
    ]
    expected = {
        "unresolved_reference": ["OUTSIDE"],
        "absent_parent_key": ["OWN_UNIQUE", "NEEDS_NAMELESS", "NEEDS_KEYLESS"],
        "already_indexed": ["ON_SHARED", "ON_OUTSIDE"],
        "unusable_source": ["UNREAD", "HEN"],
        "blocked": [
            *(f"CHAIN{depth}" for depth in range(30)),
            "ON_OUTSIDE",
            "ON_OWN_UNIQUE",
        ],
    }
    data_dir = tables(schema_objects=objects)
    failures_df = schema_sync_preflight(spark, data_dir, pair_id=1)
    assert bag(failures_df.select("reason", "object_name")) == bag(
        (reason, name) for reason in expected for name in expected[reason]
    )
    assert_matches_sql(failures_df, get_reference_sql(schema_sync_preflight), data_dir)
