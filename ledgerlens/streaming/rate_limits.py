"""Rate limiting over a stream of logged requests.

Requests are logged out of order, so each is buffered until no earlier request can still arrive on
time. Pending requests and quota usage are stored in tables and committed with the verdicts. Using
per-user streaming state instead would send all of a hot user's requests through a single task.

Verdicts are partitioned by request hour, so delayed or duplicate requests read only the relevant partitions.
"""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    flatten,
    greatest,
    lit,
    sequence,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from ledgerlens.functions.numbers import floor_divide
from ledgerlens.functions.times import (
    EPOCH,
    HOUR,
    MICROSECOND,
    timestamp_ntz_literal,
    units_since_epoch,
)
from ledgerlens.operators.rate_limits import REQUEST_COLUMNS, RateLimit
from ledgerlens.schemas import TABLE_SCHEMAS
from ledgerlens.sources.scratch import empty_table, materialize_observed, scratch_area
from ledgerlens.sources.store import Commit, Store
from ledgerlens.streaming.batches import commit_each_batch

ALLOWED = "allowed"
DENIED = "denied"
LATE = "late"

_MIN_TIME_SENTINEL = -(2**62)
_TIME_ORDER = ["requested_at"]


class StreamingRateLimiter:
    """Applies a rate limit and appends one row per request to ``verdicts``.

    A request is late, and uses no quota, if it was logged more than ``max_delay`` after it was made.
    Other requests are evaluated once the watermark (stored as ``horizon``) passes them. The watermark is
    ``max_delay`` behind the read position: the latest ``logged_at`` seen, capped at the earliest in any unread file.

    An on-time request can still arrive after later ones were evaluated, either in a delayed file or after
    the log was closed. Verdicts are final, so it is allowed only if already allowed requests leave enough quota.
    """

    def __init__(self, store: Store, limit: RateLimit, max_delay: timedelta):
        self._store = store
        self._limit = limit
        self._max_delay = max_delay // MICROSECOND
        self._no_requests = empty_table(store.spark, TABLE_SCHEMAS["api_requests"])
        self._made = units_since_epoch("requested_at")
        self._logged = units_since_epoch("logged_at")
        self._hour = units_since_epoch("requested_at", HOUR)
        self._is_late = self._logged - self._made > self._max_delay

    def follow(
        self, log_df: DataFrame, backlog_df: DataFrame | None = None
    ) -> DataStreamWriter:
        """Return a writer for ``log_df``. If existing files span several batches, also pass them as ``backlog_df``."""
        unread_files = _UnreadFiles(backlog_df)
        stream_df = log_df.withColumn("file_time", _file_modification_micros())
        return commit_each_batch(
            stream_df,
            self._store,
            lambda df, commit: self._advance(df, commit, unread_files),
        )

    def settle(self, closing: bool) -> None:
        """Evaluate pending requests that are due, or all of them if ``closing``. Call after all files are read."""
        pending_df = self._store.read("waiting", self._no_requests)
        watermark = self._mark("clock") - self._max_delay
        if not pending_df.filter(self._is_due(watermark, closing)).isEmpty():
            with scratch_area(self._store.spark), self._store.commit() as commit:
                self._judge(pending_df, commit, watermark, closing)

    def verdicts(self, hours: Collection[int] | None = None) -> DataFrame:
        """Read the verdicts, optionally pruned to the given partitions (request hours since the Unix epoch)."""
        empty_df = self._no_requests.select(
            *REQUEST_COLUMNS, lit(LATE).alias("verdict")
        )
        return self._store.read(
            "verdicts",
            empty_df,
            only=lambda folder: hours is None or folder.part in hours,
        )

    def _mark(self, name: str) -> int:
        """Return a committed timestamp property in microseconds, or the minimum sentinel if it is unset."""
        return self._store.properties.get(name, _MIN_TIME_SENTINEL)

    def _is_due(self, watermark: int, closing: bool) -> Column:
        return self._is_late | (self._made < watermark) | lit(closing)

    def _advance(
        self, batch_df: DataFrame, commit: Commit, unread_files: "_UnreadFiles"
    ) -> None:
        # Only rows logged at or before the committed clock can duplicate a request that was already evaluated.
        overlap_hours = collect_set(
            when(self._logged <= self._mark("clock"), self._hour)
        )
        hours, max_logged_at, file_time = batch_df.agg(
            overlap_hours, F.max(self._logged), F.max("file_time")
        ).first()
        if max_logged_at is None:
            return
        new_df = batch_df.drop("file_time").join(
            self.verdicts(set(hours)), "request_id", "left_anti"
        )
        commit.properties["clock"] = clock = max(max_logged_at, self._mark("clock"))
        watermark = min([clock, *unread_files.first_times(file_time)]) - self._max_delay
        if watermark > self._mark("horizon"):
            self._judge(
                self._store.read("waiting", self._no_requests).unionByName(new_df),
                commit,
                watermark,
            )
        else:
            commit.append("waiting", new_df)

    def _judge(
        self,
        requests_df: DataFrame,
        commit: Commit,
        watermark: int,
        closing: bool = False,
    ) -> None:
        is_due = self._is_due(watermark, closing)
        event_time = when(is_due & ~self._is_late, self._made)
        requests_df, stats = materialize_observed(
            requests_df.dropDuplicates(["request_id"]),
            first=coalesce(F.min(event_time), lit(-_MIN_TIME_SENTINEL)),
            last=greatest(F.max(event_time), lit(self._mark("last_judged"))),
            hours=flatten(collect_set(self._hours_around(event_time))),
        )
        candidates_df = requests_df.filter(event_time.isNotNull()).select(
            *REQUEST_COLUMNS
        )
        quota_df = self._store.read("quota", self._no_requests).select(*REQUEST_COLUMNS)
        if stats["first"] > self._mark("last_judged") and stats["first"] >= self._mark(
            "horizon"
        ):
            # Requests already using quota sort first and are admitted again, which restores the limiter's state.
            admitted_df = self._limit.admitted(candidates_df.unionByName(quota_df))
        else:
            needs_history = stats["first"] < self._mark("horizon")
            usage_df = (
                self._allowed_near(stats["first"], stats["hours"])
                if needs_history
                else quota_df
            )
            admitted_df = self._limit.admitted_beside(
                candidates_df, usage_df.join(candidates_df, "user_id", "left_semi")
            )

        admitted_df = admitted_df.select("request_id", lit(ALLOWED).alias("verdict"))
        evaluated_df = requests_df.filter(is_due).join(
            admitted_df, "request_id", "left"
        )
        verdict = (
            when(self._is_late, LATE)
            .otherwise(coalesce("verdict", lit(DENIED)))
            .alias("verdict")
        )
        verdicts_df = commit.append(
            "verdicts",
            evaluated_df.select(*REQUEST_COLUMNS, verdict),
            part=self._hour,
            order=_TIME_ORDER,
        )
        allowed_df = verdicts_df.filter(col("verdict") == ALLOWED)
        is_in_window = self._made >= watermark - self._limit.window // MICROSECOND
        quota_df = quota_df.unionByName(allowed_df.drop("verdict")).filter(is_in_window)
        commit.replace_all({"quota": quota_df, "waiting": requests_df.filter(~is_due)})
        commit.properties.update(horizon=watermark, last_judged=stats["last"])

    def _hours_around(self, event_time: Column) -> Column:
        """Return the hour partitions within one rate limit window of ``event_time``."""
        window = self._limit.window // MICROSECOND
        return sequence(
            *(
                floor_divide(event_time + offset, HOUR // MICROSECOND)
                for offset in (-window, window)
            )
        )

    def _allowed_near(self, event_time: int, hours: Collection[int]) -> DataFrame:
        """Read allowed requests in ``hours`` since ``event_time - window``, including any evicted from ``quota``."""
        is_in_range = col("requested_at") >= timestamp_ntz_literal(
            EPOCH + event_time * MICROSECOND - self._limit.window
        )
        return (
            self.verdicts(set(hours))
            .filter(is_in_range & (col("verdict") == ALLOWED))
            .drop("verdict")
        )


class _UnreadFiles:
    """Tracks the files a stream has yet to read. Spark orders them by modification time, not by their contents."""

    def __init__(self, backlog_df: DataFrame | None):
        self._backlog = backlog_df
        self._files: list[Row] | None = [] if backlog_df is None else None

    def first_times(self, file_time: int) -> list[int]:
        """Return the earliest ``logged_at`` per file modification time from ``file_time`` on. Scans the files once."""
        if self._files is None:
            grouped = self._backlog.filter(
                _file_modification_micros() >= file_time
            ).groupBy(_file_modification_micros())
            self._files = grouped.agg(F.min(units_since_epoch("logged_at"))).collect()
        return [
            min_logged_at
            for modified_at, min_logged_at in self._files
            if modified_at >= file_time
        ]


def _file_modification_micros() -> Column:
    return unix_micros("_metadata.file_modification_time")
