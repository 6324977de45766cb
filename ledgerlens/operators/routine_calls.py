"""Registration of the roster's stored routines, and a report that calls each of them from SQL."""

from pyspark.sql import DataFrame

from ledgerlens.functions.routines import register_routines
from ledgerlens.operators.relational import union_all
from ledgerlens.operators.roster import select_groups, select_students

_ROUTINE_CALL_SQL = (
    """SELECT 'award' AS routine_name, employee_id AS call_id,
              award(month_salary, bonus_percent) AS result_number,
              award_error(month_salary, bonus_percent) AS error_code
       FROM {payroll}""",
    """SELECT 'student_count' AS routine_name, group_id AS call_id, student_count(group_id) AS result_number
       FROM (SELECT DISTINCT group_id FROM {changes} WHERE group_id IS NOT NULL)""",
    """SELECT 'insert_command' AS routine_name, row_id AS call_id, insert_command(row_id) AS result_text
       FROM (SELECT DISTINCT row_id FROM {changes} WHERE entity = 'GROUP' AND row_id IS NOT NULL)""",
    "SELECT 'parity' AS routine_name, 0L AS call_id, parity() AS result_text",
)


def register_roster_routines(roster: DataFrame) -> None:
    """Register the SQL routines over the roster's students and groups, exposing group counters as ``(id, val)``."""
    group_counters = select_groups(roster).withColumnsRenamed(
        {"row_id": "id", "c_val": "val"}
    )
    register_routines(roster.sparkSession, select_students(roster), group_counters)


def run_routine_calls(
    payroll: DataFrame, roster: DataFrame, changes: DataFrame
) -> DataFrame:
    """Call each routine from SQL and union the results.

    The report contains each employee's pay, the student count and INSERT statement for each group
    referenced by pending changes, and the even/odd majority result.
    """
    register_roster_routines(roster)
    results = union_all(
        roster.sparkSession.sql(query, payroll=payroll, changes=changes)
        for query in _ROUTINE_CALL_SQL
    )
    result_number = results.result_number.cast("decimal(20,4)")
    return results.select(
        "routine_name", "call_id", result_number, "result_text", "error_code"
    )
