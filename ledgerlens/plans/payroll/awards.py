"""Annual compensation computed from the ``payroll`` table."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.payroll import with_awards
from ledgerlens.sources.tables import read_table


def payroll_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's annual pay (12 monthly salaries plus bonus), or an error code for invalid input."""
    return with_awards(read_table(spark, data_dir, "payroll"))
