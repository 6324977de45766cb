"""Calculate annual compensation for every employee on a payroll."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerlens.functions.payroll import award, award_error


def with_awards(
    payroll: DataFrame,
    salary_column: str = "month_salary",
    bonus_percent_column: str = "bonus_percent",
) -> DataFrame:
    """Add each employee's ``award``. Invalid rows get an ``error_code`` instead of failing the job."""
    inputs = col(salary_column), col(bonus_percent_column)
    return payroll.withColumns(
        {"error_code": award_error(*inputs), "award": award(*inputs)}
    )
