from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lit

from ledgerlens.operators.timelines import (
    SLICE,
    SLICES_PER_TASK,
    Timelines,
    descending,
    prefix_max,
    prefix_sum,
    previous_non_null,
    number_rows,
)
from tests.support import bag, physical_plan


@pytest.fixture
def events(spark):
    choice = Random(0).choice
    rows = [
        (
            choice(
                [
                    None,
                    None,
                    'hot "key"',
                    'hot "key"',
                    'hot "key"',
                    f"cold {event_id % 9}",
                ]
            ),
            choice([None, Decimal("-1.5"), Decimal("2")]),
            datetime(2024, 3, 10, 2, 30) + timedelta(microseconds=choice(range(3))),
            event_id,
            choice([None] * 60 + [-4, 1, 7]),
        )
        for event_id in range(400)
    ]
    return spark.createDataFrame(
        rows, "key string, amount decimal(5,2), at timestamp_ntz, id int, value int"
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_match_native_windows(events, tiny_slices, keys):
    order_cols = ["amount", "at", "id"]
    value_col = col("value")
    timelines = Timelines.of(events, keys, order_cols)
    assert timelines.cuts.count > 1

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = events.select(
        "*",
        coalesce(F.sum(value_col).over(preceding_window), lit(0)),
        F.max(value_col).over(preceding_window),
        last(value_col, ignorenulls=True).over(preceding_window),
    )
    sliced = timelines.look_back(
        total=prefix_sum(value_col),
        peak=prefix_max(value_col),
        last=previous_non_null(value_col),
    )
    assert bag(sliced.rows) == bag(expected_df)


def test_skewed_key_with_tied_sort_values_is_split_across_slices(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "id", "if(id % 2 = 0, -1, id % 999) AS key", "0 AS tied"
    )
    slice_sizes_df = (
        Timelines.of(skewed_df, ["key"], ["tied", "id"])
        .sliced.groupBy("key", SLICE)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 5_000


def test_thousand_slices_can_be_planned_and_filtered(spark, tiny_slices):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1000 // SLICES_PER_TASK)
    timelines = Timelines.of(session.range(10_000), [], ["id"])
    assert bag(timelines.sliced.filter(col(SLICE) == 700).select("id")) == bag(
        zip(range(7000, 7010))
    )


def test_plan_without_skew_has_one_shuffle_and_no_joins(spark):
    plan = physical_plan(
        number_rows(
            spark.range(60_000).selectExpr("id", "id % 999 AS key"), ["key"], ["id"]
        )
    )
    assert (plan.count("Exchange"), plan.count("Join")) == (1, 0)


def test_descending_handles_full_bigint_range_and_sorts_nulls_last(spark):
    values = [2**63 - 1, 0, -(2**63), None]
    numbered_df = number_rows(
        spark.createDataFrame(zip(values), "value bigint"), [], descending(col("value"))
    )
    assert bag(numbered_df) == bag(zip(values, range(1, 5)))
