"""Stateful replay for rules where each step depends on the outcome of earlier steps.

Window functions can't express these rules, so a small Python generator processes each key's rows in order.
Spark partitions and sorts; rows stream through the generator in Arrow batches and are never collected.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlens.operators.relational import SortOrder, union_all
from ledgerlens.operators.timelines import SLICE, Timelines
from ledgerlens.sources.scratch import materialize

# Splitting a key costs at least one extra pass over it, so slices are much larger than for window functions.
MIN_REPLAY_SLICE_ROWS = 5_000
_OUTPUT_BATCH_ROWS = 10_000

ReplayFunction = Callable[[Iterator[tuple]], Iterable[tuple]]


def walk_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    inputs: Sequence[str],
    walk: ReplayFunction,
    outputs: str,
) -> DataFrame:
    """Apply ``walk`` to each key's ordered tuples of ``inputs`` and return its output with the key columns.

    ``outputs`` is the DDL schema of the yielded tuples. Array columns are passed to ``walk`` as NumPy arrays.
    """
    schema = StructType(
        [*rows.select(*keys).schema.toNullable(), *StructType.fromDDL(outputs)]
    )
    arrow_schema = to_arrow_schema(schema)
    num_key_cols = len(keys)

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(*map(_to_python_values, batch.columns))
        )
        results = (
            key + result
            for key, group in groupby(records, lambda record: record[:num_key_cols])
            for result in walk(record[num_key_cols:] for record in group)
        )
        while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    ordered = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return ordered.select(*keys, *inputs).mapInArrow(replay_partition, schema)


def slice_for_replay(
    events: DataFrame, keys: Sequence[str], order: SortOrder, size: int | None = None
) -> Timelines:
    return Timelines.of(events, keys, order, MIN_REPLAY_SLICE_ROWS, size)


def replay_slices(
    events: Timelines,
    inputs: Sequence[str],
    walk: ReplayFunction,
    outputs: str,
    next_openings: Callable[[DataFrame], DataFrame],
    first_openings: DataFrame | None = None,
) -> DataFrame:
    """Replay all slices in parallel, producing the same result as a sequential replay of each key.

    A slice's initial state is passed as extra events with null order columns, so they sort first. The
    first pass uses the states in ``first_openings``, which must be correct for a key's first slice and
    are estimates for the rest. ``next_openings`` refines them from the current results, and only slices
    whose initial state changed are replayed, until the states converge. Each pass finalizes at least
    one more slice per key; when state is short-lived, two passes are enough.
    """
    slice_keys = [*events.keys, SLICE]

    def run_pass(rows: DataFrame) -> DataFrame:
        return walk_keys(rows, slice_keys, events.order, inputs, walk, outputs)

    states = first_openings
    seeded_events = (
        events.sliced if states is None else union_all([events.sliced, states])
    )
    first_results = materialize(run_pass(seeded_events))
    if not events.cuts.count:
        return first_results

    split_key_events = materialize(events.sliced.where(events.is_cut))
    results = first_results.where(events.is_cut)
    while True:
        new_states = materialize(next_openings(results))
        changed_states = (
            new_states if states is None else _symmetric_difference(new_states, states)
        )
        stale = materialize(changed_states.select(*slice_keys).distinct())
        if stale.isEmpty():
            return first_results.where(~events.is_cut).unionByName(results)
        # There are at most two slices per split point, so ``stale`` is small enough to broadcast.
        replayed = run_pass(
            union_all([split_key_events, new_states]).join(
                broadcast(stale), slice_keys, "left_semi"
            )
        )
        results = materialize(
            results.join(broadcast(stale), slice_keys, "left_anti").unionByName(
                replayed
            )
        )
        states = new_states


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    return (
        left.unionByName(right).groupBy(*left.columns).count().where(col("count") == 1)
    )


def _to_python_values(column: pa.Array) -> Sequence:
    return (
        column.to_numpy(zero_copy_only=False)
        if pa.types.is_list(column.type)
        else column.to_pylist()
    )
