"""Tests for calling stored routines from SQL."""

from decimal import Decimal
from itertools import product

import pytest

from ledgerlens.operators.payroll import with_awards
from ledgerlens.operators.routine_calls import run_routine_calls
from ledgerlens.plans.sql.statements import sql_query
from ledgerlens.sources.tables import read_table, read_tables
from tests.support import bag, physical_plan

ROSTER = [
    (1, "GROUP", None, "a", -4),
    (2, "GROUP"),
    (1, "STUDENT", 1),
    (2, "STUDENT", 1),
    (3, "STUDENT", 9),
]


def test_sql_award_matches_payroll_job_without_python_udfs(spark, tables):
    salaries = [None, *map(Decimal, ["-1", "0", "0.01", "1234.56", "9999999999.99"])]
    percents = [None, *map(Decimal, ["-1", "-0.5", "0", "12.5", "37", "100", "101"])]
    data_dir = tables(
        payroll=[
            (employee_id, *pay)
            for employee_id, pay in enumerate(product(salaries, percents))
        ]
    )
    calls = (
        "award_error(month_salary, bonus_percent), award(month_salary, bonus_percent)"
    )
    result_df = sql_query(spark, data_dir, f"SELECT *, {calls} FROM payroll")
    assert bag(result_df) == bag(with_awards(read_table(spark, data_dir, "payroll")))
    assert "Python" not in physical_plan(result_df)


@pytest.mark.parametrize(
    ("call", "expected"),
    [
        ("award(1000, 10)", Decimal(13200)),
        ("award(bonus_percent => 0, month_salary => 0.001)", Decimal("0.012")),
        ("award_error(1000, 10.0001)", -20003),
        ("award_error(1000, 1e30)", -20001),
        ("award(1000, 1e30)", None),
        ("award_error(NULL, NULL)", -20002),
        ("student_count(1)", 2),
        ("student_count(2) + student_count(NULL)", 0),
        ("insert_command(1)", "INSERT INTO MYTABLE (id, val) VALUES (1, -4);"),
        ("insert_command(2)", "INSERT INTO MYTABLE (id, val) VALUES (2, NULL);"),
        ("insert_command(3)", "Line with ID 3 not found"),
        ("insert_command(NULL)", "Line with ID NULL not found"),
    ],
)
def test_calls_with_literal_arguments(spark, tables, call, expected):
    assert (
        sql_query(spark, tables(roster_rows=ROSTER), f"SELECT {call}").first()[0]
        == expected
    )


def test_routine_can_filter_its_own_source_table(spark, tables):
    statement = "SELECT row_id FROM roster_rows WHERE student_count(group_id) = 1"
    assert bag(sql_query(spark, tables(roster_rows=ROSTER), statement)) == bag([(3,)])


@pytest.mark.parametrize(
    ("values", "vote"),
    [([], "EQUAL"), ([-1, 2, None], "EQUAL"), ([-3], "FALSE"), ([0], "TRUE")],
)
def test_parity_compares_even_and_odd_counts(spark, tables, values, vote):
    groups = [
        (row_id, "GROUP", None, None, value) for row_id, value in enumerate(values)
    ]
    assert (
        sql_query(spark, tables(roster_rows=groups), "SELECT parity()").first()[0]
        == vote
    )


def test_report_calls_each_routine_once_per_id(spark, tables):
    changes = [
        (1, "STUDENT", "UPDATE", 3, 9),
        (2, "STUDENT", "UPDATE", 1, 9),
        (3, "GROUP", "DELETE", 5),
        (4, "GROUP"),
    ]
    data_dir = tables(
        payroll=[(7, Decimal(-1), Decimal(0))],
        roster_rows=ROSTER,
        roster_changes=changes,
    )
    assert bag(
        run_routine_calls(
            *read_tables(spark, data_dir, "payroll", "roster_rows", "roster_changes")
        )
    ) == bag(
        [
            ("award", 7, None, None, -20002),
            ("student_count", 9, 1, None, None),
            ("insert_command", 5, None, "Line with ID 5 not found", None),
            ("parity", 0, None, "TRUE", None),
        ]
    )
