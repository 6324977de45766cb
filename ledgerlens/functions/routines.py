"""Stored routines that SQL statements can call by name.

These are SQL UDFs, which the optimizer inlines into the calling statement. They need no Python
worker, and a table lookup is planned as a single join regardless of the number of input rows.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.errors import ErrorCode
from ledgerlens.functions.payroll import MONTHS_PER_YEAR
from ledgerlens.functions.sql_text import insert_statement

# Use a larger scale than the money type so the implicit cast doesn't round an invalid argument to a valid one.
_PAY_PARAMETERS = "month_salary DECIMAL(38, 18), bonus_percent DOUBLE"

_ROUTINE_DEFINITIONS = (
    f"""award_error({_PAY_PARAMETERS}) RETURNS INT
    COMMENT 'The code of the first rule that the pay input breaks, or null.'
    RETURN CASE WHEN bonus_percent % 1 != 0 THEN {ErrorCode.BONUS_NOT_WHOLE.value}
                WHEN bonus_percent NOT BETWEEN 0 AND 100 THEN {ErrorCode.BONUS_OUT_OF_RANGE.value}
                WHEN month_salary IS NULL OR month_salary <= 0 THEN {ErrorCode.SALARY_NOT_POSITIVE.value} END""",
    f"""award({_PAY_PARAMETERS}) RETURNS DECIMAL(20, 4)
    COMMENT 'Twelve salaries plus the bonus. Null if the input is invalid or has no percent.'
    RETURN CASE WHEN award_error(month_salary, bonus_percent) IS NULL
                THEN month_salary * CAST((100 + bonus_percent) * {MONTHS_PER_YEAR} AS DECIMAL(4)) * 0.01 END""",
    """student_count(wanted_group BIGINT) RETURNS BIGINT
    COMMENT 'How many students name the group.'
    RETURN (SELECT count(*) FROM routine_students WHERE group_id = wanted_group)""",
    """insert_command(wanted_id BIGINT) RETURNS STRING
    COMMENT 'The INSERT statement that recreates the row with this id.'
    RETURN coalesce((SELECT min(statement) FROM routine_values WHERE id = wanted_id),
                    concat('Line with ID ', coalesce(CAST(wanted_id AS STRING), 'NULL'), ' not found'))""",
    """parity() RETURNS STRING
    COMMENT 'Whether even values outnumber odd ones: TRUE, FALSE or EQUAL.'
    RETURN (SELECT CASE sign(count_if(val % 2 = 0) - count_if(val % 2 != 0))
                   WHEN 1 THEN 'TRUE' WHEN -1 THEN 'FALSE' ELSE 'EQUAL' END FROM routine_values)""",
)


def register_routines(
    spark: SparkSession,
    students: DataFrame,
    values: DataFrame,
    table_name: str = "MYTABLE",
) -> None:
    """Register ``award``, ``award_error``, ``student_count``, ``insert_command`` and ``parity`` in this session.

    ``students`` needs a ``group_id`` column, and ``values`` needs ``id`` and ``val``. Generated INSERT
    statements target ``table_name``. Calling this again replaces the routines and their temp views.
    """
    values = values.select("id", "val")
    students.select("group_id").createOrReplaceTempView("routine_students")
    statement = insert_statement(table_name, values.schema)
    values.withColumn("statement", statement).createOrReplaceTempView("routine_values")
    for definition in _ROUTINE_DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
