"""Skew-safe ordered window aggregations.

``Window.partitionBy(key)`` sends all rows for a key to one task, and an unpartitioned window does the
same for the whole table. This module samples the data to find hot keys, which exceed one task's share
of the rows, and range-partitions them into slices by sort order. The window runs per slice, and each
slice is then joined to a one-row summary of the preceding slices.

Sampling affects only the slice boundaries, never the result. Boundaries are literals, so slice
assignment is deterministic across task retries. Without hot keys, the plan is a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    get,
    greatest,
    last,
    lit,
    max_by,
    reverse,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from ledgerlens.operators.relational import SortOrder, union_all
from ledgerlens.session import task_count

SLICE = "_slice"

# Caps the size of the sample, the boundary list and the broadcast summaries, regardless of input size.
MAX_SLICES = 4096
# Below this row count, sorting in one task is faster than propagating summaries between slices.
MIN_SLICE_ROWS = 2_000
SAMPLES_PER_SLICE = 16
# Slices are hash-partitioned across tasks, so using several per task balances the load.
SLICES_PER_TASK = 4

_FULL_PRECISION = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class PrefixAggregate:
    """An aggregate over the preceding rows that can be merged from per-slice partial results."""

    value: Column
    over_rows: Callable[[Column], Column]
    over_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def prefix_sum(value: Column) -> PrefixAggregate:
    """Build an aggregate for the sum of the preceding values, or 0 if there are none."""
    return PrefixAggregate(
        value,
        over_rows=F.sum,
        over_slice=lambda value, _: F.sum(value),
        combine=lambda local_sum, offset: coalesce(local_sum, lit(0))
        + coalesce(offset, lit(0)),
    )


def prefix_max(value: Column) -> PrefixAggregate:
    """Build an aggregate for the maximum of the preceding values."""
    return PrefixAggregate(
        value,
        over_rows=F.max,
        over_slice=lambda value, _: F.max(value),
        combine=greatest,
    )


def previous_non_null(value: Column) -> PrefixAggregate:
    """Build an aggregate for the last non-null value before the current row."""
    return PrefixAggregate(
        value,
        over_rows=partial(last, ignorenulls=True),
        over_slice=lambda value, position: max_by(
            value, when(value.isNotNull(), position)
        ),
        combine=coalesce,
    )


@dataclass(frozen=True)
class SliceBoundaries:
    """A sorted literal array of ``count`` boundary points, each a struct of key and sort position."""

    points: Column
    count: int

    def assign(self, df: DataFrame, point: Column) -> DataFrame:
        """Add ``SLICE``, the number of boundaries at or before each row, by binary search unrolled into projections."""
        if not self.count:
            return df.withColumn(SLICE, lit(0))
        search_df = df.withColumns({"_point": point, "_passed": lit(0)})
        slice_index = col("_passed")
        for bit in reversed(range(self.count.bit_length())):
            stride = 1 << bit
            reaches_boundary = get(self.points, slice_index + (stride - 1)) <= col(
                "_point"
            )
            search_df = search_df.withColumn(
                "_passed", slice_index + when(reaches_boundary, stride).otherwise(0)
            )
        # explode blocks predicate pushdown: a slice filter pushed through the search would double in size per step.
        return search_df.select(*df.columns, explode(array(slice_index)).alias(SLICE))


@dataclass(frozen=True)
class Timelines:
    """Rows ordered within each key, with each row's slice index in the ``SLICE`` column.

    A key's slice indexes are consecutive and increase with the sort order.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: SortOrder
    cuts: SliceBoundaries

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: SortOrder,
        min_slice_rows: int = 0,
        size: int | None = None,
    ) -> "Timelines":
        """Split ``df`` into slices. It is evaluated more than once, so materialize it first if it is expensive.

        ``order`` sorts ascending with nulls first and must be unique within each key. Pass the row count,
        or an upper bound, as ``size`` to avoid a ``count()``.
        """
        point = _point_struct(keys, order)
        size = df.count() if size is None else size
        boundaries = _find_slice_boundaries(
            df.select(point.alias("point")), size, min_slice_rows or MIN_SLICE_ROWS
        )
        return cls(boundaries.assign(df, point), keys, order, boundaries)

    def including(self, df: DataFrame) -> "Timelines":
        """Append rows without resampling. Intended for a few rows per key, such as initial values."""
        new_rows = self.cuts.assign(df, _point_struct(self.keys, self.order))
        return replace(self, sliced=union_all([self.sliced, new_rows]))

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE)

    @property
    def is_cut(self) -> Column:
        """Whether the row's key spans multiple slices."""
        return array_contains(
            array_distinct(self.cuts.points["key"]), _key_struct(self.keys)
        )

    @property
    def last_slice(self) -> Column:
        """The index of the last slice for the row's key."""
        reverse_position = array_position(
            reverse(self.cuts.points["key"]), _key_struct(self.keys)
        ).cast("int")
        return when(self.is_cut, self.cuts.count + 1 - reverse_position).otherwise(
            col(SLICE)
        )

    def look_back(self, **aggregates: PrefixAggregate) -> "Timelines":
        """Add columns that aggregate the preceding rows with the same key. Chained calls share a shuffle."""
        window = preceding_rows_window([*self.keys, SLICE], self.order)
        df = self.sliced.withColumns(
            {
                name: agg.over_rows(agg.value).over(window)
                for name, agg in aggregates.items()
            }
        )
        prefixes = {name: lit(None) for name in aggregates}
        if self.cuts.count:
            join_condition = [
                col(key).eqNullSafe(col("_carried")[key]) for key in [*self.keys, SLICE]
            ]
            df = df.join(
                broadcast(self._carried_into_slices(aggregates)), join_condition, "left"
            )
            prefixes = {name: col("_carried")[name] for name in aggregates}
        combined = {
            name: agg.combine(col(name), prefixes[name])
            for name, agg in aggregates.items()
        }
        return replace(self, sliced=df.withColumns(combined).drop("_carried"))

    def _carried_into_slices(self, aggregates: dict[str, PrefixAggregate]) -> DataFrame:
        """Aggregate the preceding slices for each slice of a hot key. Returns at most two rows per boundary."""
        position = _to_struct(self.order)
        slice_totals = (
            self.sliced.filter(self.is_cut)
            .groupBy(*self.keys, SLICE)
            .agg(
                *(
                    agg.over_slice(agg.value, position).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        window = preceding_rows_window(self.keys, [SLICE])
        prefixes = [
            agg.over_rows(col(name)).over(window).alias(name)
            for name, agg in aggregates.items()
        ]
        return slice_totals.select(
            struct(*self.keys, SLICE, *prefixes).alias("_carried")
        )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    name: str = "place",
    size: int | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers within each key, or globally if ``keys`` is empty."""
    numbered = (
        Timelines.of(df, keys, order, size=size)
        .look_back(**{name: prefix_sum(lit(1))})
        .rows
    )
    return numbered.withColumn(name, col(name) + 1)


def descending(column: Column) -> list[Column]:
    """Return sort keys that order an integer column descending with nulls last."""
    return [column.isNull(), bitwise_not(column)]


def preceding_rows_window(keys: Sequence[str], order: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _to_struct(parts: SortOrder) -> Column:
    columns = (col(part) if isinstance(part, str) else part for part in parts)
    return struct(
        *(column.alias(f"part{index}") for index, column in enumerate(columns))
    )


def _key_struct(keys: Sequence[str]) -> Column:
    return _to_struct(keys or [lit(0)])


def _point_struct(keys: Sequence[str], order: SortOrder) -> Column:
    return struct(_key_struct(keys).alias("key"), _to_struct(order).alias("position"))


def _find_slice_boundaries(
    points: DataFrame, total: int, min_slice_rows: int
) -> SliceBoundaries:
    """For each key with more than one task's share of the split points, use all but its first as boundaries."""
    num_tasks = task_count(points.sparkSession)
    splits = _sample_split_points(
        points,
        total,
        min(num_tasks * SLICES_PER_TASK, MAX_SLICES, total // min_slice_rows),
    )
    by_key = (list(group) for _, group in groupby(splits, lambda split: split.key))
    boundaries = [
        split.point
        for group in by_key
        if len(group) * num_tasks > len(splits)
        for split in group[1:]
    ]
    parsed = from_json(
        lit(f"[{','.join(boundaries)}]"),
        ArrayType(points.schema["point"].dataType),
        _FULL_PRECISION,
    )
    return SliceBoundaries(sort_array(parsed), len(boundaries))


def _sample_split_points(points: DataFrame, total: int, num_slices: int) -> list[Row]:
    """Return sampled split points, as JSON, that divide the sorted rows into roughly equal slices."""
    if num_slices < 2:
        return []
    sample_size = num_slices * SAMPLES_PER_SLICE
    json_columns = [
        to_json("point.key", _FULL_PRECISION).alias("key"),
        to_json("point", _FULL_PRECISION).alias("point"),
    ]
    sample_df = (
        points.sample(min(1.0, sample_size / total), seed=0)
        .orderBy("point")
        .limit(2 * sample_size)
    )
    sample = sample_df.select(*json_columns).collect()
    num_splits = min(num_slices, len(sample))
    return [sample[index * len(sample) // num_splits] for index in range(num_splits)]
