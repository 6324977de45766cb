"""Exact integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide, rounding toward negative infinity. Avoids the cast to double in ``floor(dividend / divisor)``."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "int"
    )
