"""Synthetic tables of any size. Values are derived deterministically from the row id, regardless of partitioning."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from ledgerlens.functions.times import MINUTE, interval_literal, timestamp_ntz_literal


def random_values(
    spark: SparkSession, num_rows: int, seed: int, max_value: int = 500_000
) -> DataFrame:
    """Generate ids 1 to ``num_rows``, each with a uniformly distributed integer ``val`` from 0 to ``max_value``."""
    value = pmod(xxhash64(lit(seed).cast("bigint"), "id"), lit(max_value + 1))
    return spark.range(1, num_rows + 1).withColumn("val", value)


def generate_orders(
    spark: SparkSession, num_rows: int, end_time: datetime, num_users: int = 100
) -> DataFrame:
    """Generate completed orders, one per minute going back from ``end_time``, assigned to users round-robin."""
    row_id = col("id")
    return spark.range(1, num_rows + 1).select(
        row_id.alias("order_id"),
        (row_id % num_users + 1).alias("user_id"),
        (timestamp_ntz_literal(end_time) - interval_literal(MINUTE) * row_id).alias(
            "created_at"
        ),
        lit("completed").alias("status"),
    )
