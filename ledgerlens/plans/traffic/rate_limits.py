"""Batch and streaming jobs for fixed-window and sliding-window rate limiting of the request log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.times import floor_time
from ledgerlens.operators.rate_limits import (
    FixedWindow,
    SlidingWindow,
    deduplicate_requests,
    with_admission_flags,
)
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import read_table, stream_table
from ledgerlens.streaming.batches import run_available_now
from ledgerlens.streaming.rate_limits import StreamingRateLimiter

QUOTA = 3
WINDOW = timedelta(seconds=10)
MAX_DELAY = timedelta(minutes=10)


def limit_comparison(
    spark: SparkSession, data_dir: str, quota: int = QUOTA, window: timedelta = WINDOW
) -> DataFrame:
    """Return each logged request with its verdict under the fixed-window and sliding-window limits.

    The fixed-window limit admits the first requests of each window, so up to twice the quota can pass around a
    window boundary. The sliding-window limit looks back one window from each request and counts only admitted
    requests.
    """
    requests = deduplicate_requests(read_table(spark, data_dir, "api_requests"))
    return with_admission_flags(
        requests,
        fixed_allowed=FixedWindow(quota, window),
        sliding_allowed=SlidingWindow(quota, window),
    )


def limit_burst_report(
    spark: SparkSession, data_dir: str, quota: int = QUOTA, window: timedelta = WINDOW
) -> DataFrame:
    """Report each user's fixed-window denials and the largest burst admitted across a window boundary."""
    return FixedWindow(quota, window).burst_report(
        deduplicate_requests(read_table(spark, data_dir, "api_requests"))
    )


def fixed_window_limit_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quota: int = QUOTA,
    window: timedelta = WINDOW,
    max_delay: timedelta = MAX_DELAY,
    files_per_batch: int | None = None,
    more_to_come: bool = False,
) -> DataFrame:
    """Rate-limit the request stream to ``quota`` requests per user in each fixed window.

    A request is ``allowed``, ``denied``, or ``late`` if it was logged more than ``max_delay`` after it was made.
    Verdicts are independent of ``files_per_batch`` and file order. With ``more_to_come``, the
    most recent requests are deferred to the next run.
    """
    limiter = StreamingRateLimiter(
        Store(spark, output), FixedWindow(quota, window), max_delay
    )
    verdicts = _judge(spark, data_dir, limiter, files_per_batch, more_to_come)
    window_start = floor_time("requested_at", window).alias("window_start")
    return verdicts.select("request_id", "user_id", window_start, "verdict")


def sliding_window_limit_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quota: int = QUOTA,
    window: timedelta = WINDOW,
    max_delay: timedelta = MAX_DELAY,
    files_per_batch: int | None = None,
    more_to_come: bool = False,
) -> DataFrame:
    """Rate-limit the request stream to ``quota`` admitted requests per user in any sliding window.

    A request is ``allowed``, ``denied``, or ``late`` if it was logged more than ``max_delay`` after it was made.
    Verdicts are independent of ``files_per_batch`` and file order. With ``more_to_come``, the
    most recent requests are deferred to the next run.
    """
    limiter = StreamingRateLimiter(
        Store(spark, output), SlidingWindow(quota, window), max_delay
    )
    return _judge(spark, data_dir, limiter, files_per_batch, more_to_come)


def _judge(
    spark: SparkSession,
    data_dir: str,
    limiter: StreamingRateLimiter,
    files_per_batch: int | None,
    more_to_come: bool,
) -> DataFrame:
    backlog = read_table(spark, data_dir, "api_requests") if files_per_batch else None
    run_available_now(
        limiter.follow(
            stream_table(spark, data_dir, "api_requests", files_per_batch), backlog
        )
    )
    limiter.settle(closing=not more_to_come)
    return limiter.verdicts()
