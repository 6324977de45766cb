"""Run SQL with the input tables registered as views and the stored routines as functions."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.routine_calls import register_roster_routines
from ledgerlens.sources.tables import (
    read_optional_table,
    list_existing_tables,
    read_table,
)


def sql_query(
    spark: SparkSession, data_dir: str, statement: str = "SHOW USER FUNCTIONS"
) -> DataFrame:
    """Run a Spark SQL statement that can query the tables in ``data_dir`` and call the stored routines.

    ``award(month_salary, bonus_percent)`` returns the annual pay, or null if ``award_error`` returns an error code
    for the same arguments. ``student_count(group_id)`` counts a group's students. ``insert_command(id)`` formats
    a group's id and counter as an INSERT statement, and ``parity()`` reports whether most counters are even.
    """
    for name in list_existing_tables(spark, data_dir):
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    register_roster_routines(read_optional_table(spark, data_dir, "roster_rows"))
    return spark.sql(statement)
