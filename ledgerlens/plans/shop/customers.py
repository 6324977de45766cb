"""Recency, frequency and monetary value (RFM) analysis of the shop's users."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import customers
from ledgerlens.operators.segments import SegmentModel
from ledgerlens.sources.scratch import materialize
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import read_tables

_INPUTS = ("shop_orders", "shop_order_items")


def rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest order time, order count and total spend of each user with orders, highest spend first."""
    return customers.rank_by_spend(
        customers.compute_rfm(*read_tables(spark, data_dir, *_INPUTS))
    )


def rfm_quantiles_approx(
    spark: SparkSession, data_dir: str, bands: int = 5
) -> DataFrame:
    """Compute the approximate recency, frequency and spend quantiles that split users into equal-sized bands."""
    measures = customers.compute_rfm_measures(*read_tables(spark, data_dir, *_INPUTS))
    return customers.estimate_band_boundaries(
        measures, [100 * band // bands for band in range(1, bands)]
    )


def rfm_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster customers into segments by recency, frequency and spend, numbered by ascending mean spend.

    Writes ``segments``. To assign new users later, use ``SegmentModel(**store.properties["model"])``.
    """
    measures = materialize(
        customers.compute_rfm_measures(*read_tables(spark, data_dir, *_INPUTS))
    )
    model = SegmentModel.fit(measures, segments, seed)
    with Store(spark, output).commit(model=asdict(model)) as commit:
        return commit.replace("segments", model.assign(measures))
