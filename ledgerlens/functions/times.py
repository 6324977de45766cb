"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

Spark's ``date_trunc``, ``date_format`` and ``unix_micros`` first convert a TIMESTAMP_NTZ value to the
session time zone, which shifts times around DST transitions. Interval arithmetic avoids this.
"""

import re
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, date_format, expr, trunc

from ledgerlens.functions.numbers import floor_divide

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
EPOCH = datetime(1970, 1, 1)

_PERIOD_BOUND = re.compile(r"\d{4}-\d{2}-\d{2}(?P<time> \d{2}:\d{2})?", re.ASCII)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. ``lit`` would interpret the value in the Python process's local time zone."""
    if value.tzinfo is not None:
        value = value.replace(tzinfo=None) - value.utcoffset()
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def interval_literal(length: timedelta) -> Column:
    sign = "-" if length < timedelta(0) else ""
    seconds, fraction = divmod(abs(length), SECOND)
    return expr(f"INTERVAL '{sign}{seconds}.{fraction.microseconds:06d}' SECOND")


def units_since_epoch(time_col: str, unit: timedelta = MICROSECOND) -> Column:
    """Return the number of units from 1970-01-01 to ``time_col``, rounded down."""
    micros = call_function(
        "div",
        col(time_col) - timestamp_ntz_literal(EPOCH),
        interval_literal(MICROSECOND),
    )
    return micros if unit == MICROSECOND else floor_divide(micros, unit // MICROSECOND)


def floor_time(time_col: str, unit: timedelta) -> Column:
    """Round ``time_col`` down to the start of its epoch-aligned interval of length ``unit``."""
    return timestamp_ntz_literal(EPOCH) + interval_literal(unit) * units_since_epoch(
        time_col, unit
    )


def month_start(time_col: str) -> Column:
    return trunc(col(time_col).cast("date"), "month")


def month_label(date_col: str) -> Column:
    return date_format(date_col, "yyyy-MM")


@dataclass(frozen=True)
class Period:
    """A time range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    @classmethod
    def parse(cls, start: str, end: str) -> "Period":
        """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm`` bounds. A date-only ``end`` includes that entire day."""
        return cls(
            _parse_bound(start, timedelta(0)), _parse_bound(end, timedelta(days=1))
        )

    def holds(self, time_col: str) -> Column:
        return (col(time_col) >= timestamp_ntz_literal(self.start)) & (
            col(time_col) < timestamp_ntz_literal(self.end)
        )


def _parse_bound(text: str, date_only_offset: timedelta) -> datetime:
    match = _PERIOD_BOUND.fullmatch(text)
    if not match:
        raise ValueError(f"expected yyyy-MM-dd or yyyy-MM-dd HH:mm, got {text!r}")
    bound = datetime.fromisoformat(text)
    return bound if match["time"] else bound + date_only_offset
