"""Rate limits replayed over a log of ``request_id``, ``user_id`` and ``requested_at``."""

from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    pmod,
    sort_array,
    struct,
)

from ledgerlens.functions.numbers import floor_divide
from ledgerlens.functions.times import (
    HOUR,
    MICROSECOND,
    MILLISECOND,
    SECOND,
    units_since_epoch,
)
from ledgerlens.operators.relational import top_n_per_key
from ledgerlens.operators.replay import walk_keys
from ledgerlens.sources.scratch import materialize

REQUEST_COLUMNS = ["request_id", "user_id", "requested_at"]
_ARRIVAL_ORDER = ["requested_at", "request_id"]

# Time span of a user's requests that is packed into one row for the sliding-window replay.
_BLOCK = 10 * SECOND
_WORD_BITS = 64


@dataclass(frozen=True)
class RateLimit(ABC):
    """A limit of ``quota`` requests per user per ``window``."""

    quota: int
    window: timedelta

    def __post_init__(self):
        if self.quota < 1 or self.window < MILLISECOND or self.window % MILLISECOND:
            raise ValueError(
                "a limit needs a positive quota and a window of whole milliseconds"
            )

    @abstractmethod
    def admitted(self, requests: DataFrame) -> DataFrame:
        """Return rows with the ``request_id`` of each admitted request. ``requests`` must be deduplicated."""

    def admitted_beside(self, requests: DataFrame, reserved: DataFrame) -> DataFrame:
        """Like ``admitted``, but the requests in ``reserved`` keep their quota even if they were made later.

        Whenever a reserved request would be displaced, the last request admitted before it is denied instead,
        along with any that would take its place, and the limit is reapplied.
        """
        arrival = struct(*_ARRIVAL_ORDER)
        period = units_since_epoch("requested_at", self.window)
        while True:
            admitted = materialize(
                self.admitted(requests.unionByName(reserved)).select("request_id")
            )
            displaced = reserved.join(admitted, "request_id", "left_anti").select(
                "user_id",
                explode(array(period - 1, period)).alias("period"),
                arrival.alias("claim"),
            )
            candidates = requests.withColumn("period", period).join(
                displaced, ["user_id", "period"]
            )
            conflicts = candidates.filter(arrival < col("claim"))
            cutoffs = (
                conflicts.join(admitted, "request_id")
                .groupBy("claim")
                .agg(F.max(arrival).alias("last_admitted"))
            )
            denied = materialize(
                conflicts.join(cutoffs, "claim").filter(arrival >= col("last_admitted"))
            )
            if denied.isEmpty():
                return admitted
            requests = materialize(requests.join(denied, "request_id", "left_anti"))


class FixedWindow(RateLimit):
    """Admits each user's first ``quota`` requests in every tumbling window."""

    def admitted(self, requests: DataFrame) -> DataFrame:
        return top_n_per_key(
            self._in_windows(requests),
            ["user_id", "window"],
            _ARRIVAL_ORDER,
            self.quota,
        )

    def burst_report(self, requests: DataFrame) -> DataFrame:
        """Report each user's denied requests and peak number admitted within any window-length interval.

        A burst spans at most two adjacent windows, which together admit at most twice the quota.
        """
        excess = greatest(col("count") - self.quota, lit(0))
        totals = (
            self._in_windows(requests)
            .groupBy("user_id", "window")
            .count()
            .groupBy("user_id")
            .agg(
                F.sum("count").alias("requests"),
                F.sum(excess).alias("denied"),
                count_if(excess > 0).alias("throttled_windows"),
            )
        )
        trailing_window = (
            Window.partitionBy("user_id", "edge")
            .orderBy(units_since_epoch("requested_at"))
            .rangeBetween(1 - self.window // MICROSECOND, Window.currentRow)
        )
        peaks = (
            self.admitted(requests)
            .withColumn("edge", explode(array("window", col("window") + 1)))
            .withColumn("burst", count("*").over(trailing_window))
            .groupBy("user_id")
            .agg(F.max("burst").cast("int").alias("peak_burst"))
        )
        return totals.join(peaks, "user_id")

    def _in_windows(self, requests: DataFrame) -> DataFrame:
        return requests.withColumn(
            "window", units_since_epoch("requested_at", self.window)
        )


class SlidingWindow(RateLimit):
    """Admits a request if fewer than ``quota`` requests were admitted in the preceding window.

    Denied requests consume no quota, so each decision depends on earlier ones and a user's requests
    must be replayed in order. Two optimizations mitigate skew from high-traffic users. First, the replay
    reads one bitmap per ten seconds instead of individual requests. The bitmap has a *slot* for each
    candidate request (the first ``quota`` of every millisecond), so its size is bounded regardless of
    traffic. Second, a user's requests are split into sessions wherever an inactivity gap at least as
    long as the window crosses an hour boundary, because the limit resets after such a gap.
    """

    def admitted(self, requests: DataFrame) -> DataFrame:
        with_ticks = requests.withColumn(
            "tick", units_since_epoch("requested_at", MILLISECOND)
        )
        slot = pmod("tick", lit(_BLOCK // MILLISECOND)) * self.quota + col("place") - 1
        candidates = top_n_per_key(
            with_ticks, ["user_id", "tick"], _ARRIVAL_ORDER, self.quota
        ).withColumns({"hour": _tick_in(HOUR), "block": _tick_in(_BLOCK), "slot": slot})
        bitmask = call_function(
            "shiftleft", lit(1).cast("bigint"), (col("slot") % _WORD_BITS).cast("int")
        )
        bitmaps = (
            candidates.repartition("user_id", "block")
            .groupBy(
                "user_id",
                "hour",
                "block",
                floor_divide(col("slot"), _WORD_BITS).alias("word"),
            )
            .agg(bit_or(bitmask).alias("bits"))
            .groupBy("user_id", "hour", "block")
            .agg(sort_array(collect_list(struct("word", "bits"))).alias("bitmap"))
            .join(self._sessions(with_ticks), ["user_id", "hour"])
        )
        inputs = ["block", "bitmap.word", "bitmap.bits"]
        replay_fn = partial(
            _replay_admissions, quota=self.quota, length=self.window // MILLISECOND
        )
        slots = walk_keys(
            bitmaps,
            ["user_id", "session"],
            ["block"],
            inputs,
            replay_fn,
            "block bigint, slot bigint",
        )
        return candidates.join(slots, ["user_id", "block", "slot"])

    def _sessions(self, requests: DataFrame) -> DataFrame:
        """Assign a session number to each user's active hours by counting the preceding inactivity gaps."""
        hours = requests.groupBy("user_id", _tick_in(HOUR).alias("hour")).agg(
            F.min("tick").alias("first"), F.max("tick").alias("last")
        )
        user_window = Window.partitionBy("user_id").orderBy("hour")
        is_new_session = (
            col("first") - lag("last").over(user_window) >= self.window // MILLISECOND
        )
        return hours.withColumn("follows_pause", is_new_session).select(
            "user_id",
            "hour",
            count_if("follows_pause").over(user_window).alias("session"),
        )


def deduplicate_requests(request_log: DataFrame) -> DataFrame:
    return request_log.select(*REQUEST_COLUMNS).dropDuplicates(["request_id"])


def with_admission_flags(requests: DataFrame, **limits: RateLimit) -> DataFrame:
    """Add a boolean column per named limit indicating whether that limit alone admits the request."""
    flagged = requests
    for name, limit in limits.items():
        admitted = limit.admitted(requests).select("request_id", lit(True).alias(name))
        flagged = flagged.join(admitted, "request_id", "left").fillna({name: False})
    return flagged


def _replay_admissions(
    blocks: Iterator[tuple], quota: int, length: int
) -> Iterator[tuple]:
    """Yield ``(block, slot)`` for each admitted request, skipping ahead while the quota is exhausted."""
    expiry_slots = deque(maxlen=quota)
    slots_per_block = _BLOCK // MILLISECOND * quota
    for block, word_indexes, bits in blocks:
        for word_index, pending_bits in zip(
            word_indexes.tolist(), bits.view(np.uint64).tolist()
        ):
            slot = block * slots_per_block + word_index * _WORD_BITS
            while pending_bits:
                if len(expiry_slots) == quota and slot < expiry_slots[0]:
                    step = expiry_slots[0] - slot
                else:
                    step = (pending_bits & -pending_bits).bit_length()
                    admitted_slot = slot + step - 1
                    expiry_slots.append((admitted_slot // quota + length) * quota)
                    yield block, admitted_slot % slots_per_block
                slot = slot + step
                pending_bits = pending_bits >> step


def _tick_in(unit: timedelta) -> Column:
    return floor_divide(col("tick"), unit // MILLISECOND)
