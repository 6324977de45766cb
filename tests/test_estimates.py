"""Test that estimates stay within their error bounds and trained models outperform their baselines."""

from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from ledgerlens.operators.segments import SegmentModel
from ledgerlens.plans.shop.customers import rfm_quantiles_approx, rfm_segments
from ledgerlens.plans.shop.revenue import monthly_buyers_approx
from ledgerlens.sources.store import Store
from tests.support import bag, records

CUTOFF = datetime(2025, 4, 1)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_order_lines(data_dir):
    orders = {
        order.order_id: order
        for order in records(data_dir, "shop_orders")
        if order.user_id is not None
    }
    return [
        (orders[item.order_id], item)
        for item in records(data_dir, "shop_order_items")
        if item.order_id in orders
    ]


def reference_rfm(data_dir):
    order_times, spend = defaultdict(list), Counter()
    for order in records(data_dir, "shop_orders"):
        order_times[order.user_id].append(order.created_at)
    for order, item in read_order_lines(data_dir):
        spend[order.user_id] += (item.quantity or 0) * (item.price or 0)
    last_order_dates = {
        user: max(filter(None, times)).date()
        for user, times in order_times.items()
        if any(times)
    }
    as_of_date = max(last_order_dates.values())
    last_order_dates.pop(None, None)
    return {
        user: ((as_of_date - day).days, len(order_times[user]), spend[user])
        for user, day in last_order_dates.items()
    }


def assert_close(estimates, exact_values):
    assert estimates.keys() == exact_values.keys()
    assert all(
        abs(estimates[key] - exact) <= max(0.05 * exact, 2)
        for key, exact in exact_values.items()
    )


def test_monthly_buyer_estimates_are_within_tolerance(spark, data_dir):
    category_names = {
        category.category_id: category.name
        for category in records(data_dir, "shop_categories")
    }
    category_by_product = {
        p.product_id: category_names[p.category_id]
        for p in records(data_dir, "shop_products")
        if p.category_id in category_names
    }
    users_by_group = defaultdict(list)
    for order, item in read_order_lines(data_dir):
        if order.created_at and item.product_id in category_by_product:
            month = f"{order.created_at:%Y-%m}"
            category_name = category_by_product[item.product_id]
            users_by_group["month_category", month, category_name].append(order.user_id)
            users_by_group["month", month, None].append(order.user_id)
            users_by_group["category", None, category_name].append(order.user_id)
            users_by_group["all", None, None].append(order.user_id)

    rows = monthly_buyers_approx(spark, data_dir).collect()
    assert bag(row[:4] for row in rows) == bag(
        (*key, len(users)) for key, users in users_by_group.items()
    )
    assert_close(
        {row[:3]: row.buyers for row in rows},
        {key: len(set(users)) for key, users in users_by_group.items()},
    )


def test_rfm_quantiles_are_within_one_percentage_point(spark, data_dir):
    user_rfm = np.array(list(reference_rfm(data_dir).values()), float)
    values = dict(zip(["recency_days", "frequency", "monetary"], user_rfm.T))
    rows = rfm_quantiles_approx(spark, data_dir).collect()
    assert bag(row[:2] for row in rows) == bag(
        (measure, percentile) for measure in values for percentile in (20, 40, 60, 80)
    )
    for measure, percentile, boundary in rows:
        assert boundary in values[measure]
        assert 100 * np.mean(values[measure] < boundary) <= percentile + 1
        assert 100 * np.mean(values[measure] <= boundary) >= percentile - 1


def test_rfm_segments_outperform_spend_quintiles_and_match_saved_model(
    spark, data_dir, output
):
    segments_df = rfm_segments(spark, data_dir, output)
    rows = sorted(segments_df.collect(), key=lambda row: (row.monetary, row.user_id))
    assert {row.user_id: row[1:4] for row in rows} == reference_rfm(data_dir)

    features = np.array([row[1:4] for row in rows], float)
    labels = np.array([row.segment for row in rows])
    log_features = np.log1p(features.clip(0))
    scaled_features = (log_features - log_features.mean(0)) / log_features.std(0)
    centroids = np.array(
        [scaled_features[labels == segment].mean(0) for segment in range(5)]
    )
    assert (
        np.mean(
            ((scaled_features[:, None] - centroids) ** 2).sum(2).argmin(1) == labels
        )
        >= 0.95
    )
    baseline_inertia = sum(
        len(quintile) * quintile.var(0).sum()
        for quintile in np.array_split(scaled_features, 5)
    )
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= baseline_inertia
    assert all(
        np.diff([features[labels == segment, 2].mean() for segment in range(5)]) >= 0
    )

    model = SegmentModel(**Store(spark, output).properties["model"])
    assert bag(model.assign(segments_df.drop("segment"))) == bag(segments_df)


@pytest.mark.parametrize(("kinds", "expected"), [(1, 1), (5, 5), (6, 5)])
def test_segments_do_not_collapse_when_most_users_are_identical(
    spark, tables, kinds, expected
):
    spends = [1] * 200 + [10**power for power in range(kinds)]
    data_dir = tables(
        shop_orders=[(user, user, CUTOFF) for user in range(len(spends))],
        shop_order_items=[
            (user, user, 1, 1, Decimal(spend)) for user, spend in enumerate(spends)
        ],
    )
    assert {row.segment for row in rfm_segments(spark, data_dir).collect()} == set(
        range(expected)
    )
