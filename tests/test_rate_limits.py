from collections import defaultdict
from datetime import datetime, timedelta
from random import Random

import pytest

from ledgerlens.functions.times import EPOCH, MILLISECOND
from ledgerlens.operators.rate_limits import SlidingWindow
from ledgerlens.plans.traffic.rate_limits import limit_burst_report, limit_comparison
from tests.support import bag

NOON = datetime(2025, 7, 1, 12)


def make_request_log(timestamps):
    return [
        (request_id, "ann", timestamp, timestamp)
        for request_id, timestamp in enumerate(timestamps)
    ]


def test_only_fixed_window_allows_burst_across_window_boundary(spark, tables):
    data_dir = tables(
        api_requests=make_request_log(
            NOON + timedelta(seconds=second) for second in (8, 8, 8, 11, 11, 11, 18)
        )
    )
    decisions = sorted(limit_comparison(spark, data_dir).collect())
    assert [row.fixed_allowed for row in decisions] == [True] * 6 + [False]
    assert [row.sliding_allowed for row in decisions] == [True] * 3 + [False] * 3 + [
        True
    ]
    assert bag(limit_burst_report(spark, data_dir)) == bag([("ann", 7, 1, 1, 6)])


@pytest.mark.parametrize(
    ("quota", "window"),
    [(1, MILLISECOND), (2, timedelta(seconds=7)), (5, timedelta(hours=2, minutes=10))],
)
def test_custom_limits_match_reference_including_pre_epoch_timestamps(
    spark, tables, quota, window
):
    rng = Random(quota)
    timestamps = sorted(
        EPOCH + window * rng.uniform(-20, 20) for _ in range(60 * quota)
    )

    expected, allowed_times_ms, window_counts = [], [], defaultdict(int)
    for request_id, timestamp in enumerate(timestamps):
        epoch_ms = (timestamp - EPOCH) // MILLISECOND
        window_counts[(timestamp - EPOCH) // window] += 1
        sliding_allowed = (
            sum(
                allowed_ms > epoch_ms - window // MILLISECOND
                for allowed_ms in allowed_times_ms
            )
            < quota
        )
        allowed_times_ms += [epoch_ms] * sliding_allowed
        expected.append(
            (
                request_id,
                "ann",
                timestamp,
                window_counts[(timestamp - EPOCH) // window] <= quota,
                sliding_allowed,
            )
        )
    assert bag(
        limit_comparison(
            spark, tables(api_requests=make_request_log(timestamps)), quota, window
        )
    ) == bag(expected)


@pytest.mark.parametrize(
    ("quota", "window"), [(0, MILLISECOND), (1, timedelta(0)), (1, 1.5 * MILLISECOND)]
)
def test_sliding_window_rejects_invalid_quota_or_window(quota, window):
    with pytest.raises(ValueError):
        SlidingWindow(quota, window)
