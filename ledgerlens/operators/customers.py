"""Recency, frequency and monetary value (RFM) per user."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lit,
    percentile_approx,
    posexplode,
)

from ledgerlens.operators.orders import with_totals
from ledgerlens.operators.timelines import number_rows
from ledgerlens.sources.scratch import materialize

MEASURES = ("recency_days", "frequency", "monetary")

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def compute_rfm(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the latest order time, order count and total spend for each user with an order."""
    return (
        with_totals(orders.filter(col("user_id").isNotNull()), items)
        .groupBy("user_id")
        .agg(
            F.max("created_at").alias("recency"),
            count("*").alias("frequency"),
            F.sum("order_total").alias("monetary"),
        )
    )


def rank_by_spend(users: DataFrame) -> DataFrame:
    return number_rows(materialize(users), [], [-col("monetary"), "user_id"])


def compute_rfm_measures(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the ``MEASURES`` for each user with a dated order. Recency is in days before the shop's latest order."""
    latest_order_time = orders.agg(F.max("created_at")).scalar()
    recency_days = datediff(latest_order_time.cast("date"), col("recency").cast("date"))
    rfm = compute_rfm(orders, items).filter(col("recency").isNotNull())
    return rfm.select(
        "user_id", recency_days.alias("recency_days"), "frequency", "monetary"
    )


def estimate_band_boundaries(
    measures: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of each measure in a single pass using mergeable summaries."""
    quantiles = [percentile / 100 for percentile in percentiles]
    values = measures.select(*(col(name).cast("double") for name in MEASURES))
    estimates = values.agg(
        *(
            percentile_approx(name, quantiles, _PERCENTILE_ACCURACY).alias(name)
            for name in MEASURES
        )
    )
    return (
        estimates.unpivot([], MEASURES, "measure", "boundaries")
        .select("measure", posexplode("boundaries").alias("index", "boundary"))
        .select(
            "measure", lit(list(percentiles))[col("index")].alias("percent"), "boundary"
        )
    )
