"""Exact decimal arithmetic on order lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

MONEY = "decimal(38,2)"


def line_total() -> Column:
    """Return quantity times sale price, or null if either is null."""
    return (col("quantity") * col("price")).cast(MONEY)


def money_or_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0)).cast(MONEY)


def total_revenue() -> Column:
    """Sum quantity times sale price across order lines, ignoring lines where either is null."""
    return money_or_zero(F.sum(col("quantity") * col("price")))


def total_units() -> Column:
    """Sum quantity across order lines, defaulting to 0."""
    return coalesce(F.sum("quantity"), lit(0))
