"""Annual pay calculation from a monthly salary and a bonus percentage."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from ledgerlens.errors import ErrorCode

MONTHS_PER_YEAR = 12


def award_error(salary: Column, bonus_percent: Column) -> Column:
    """Return the error code of the first failed validation rule, or null. A null ``bonus_percent`` is valid."""
    return (
        when(bonus_percent % 1 != 0, ErrorCode.BONUS_NOT_WHOLE.value)
        .when(~bonus_percent.between(0, 100), ErrorCode.BONUS_OUT_OF_RANGE.value)
        .when(salary.isNull() | (salary <= 0), ErrorCode.SALARY_NOT_POSITIVE.value)
    )


def award(salary: Column, bonus_percent: Column) -> Column:
    """Return annual salary plus bonus, or null if the input is invalid or ``bonus_percent`` is null."""
    annual_pay = (1 + bonus_percent * lit(Decimal("0.01"))) * MONTHS_PER_YEAR * salary
    return when(
        award_error(salary, bonus_percent).isNull(), annual_pay.cast("decimal(20,4)")
    )
