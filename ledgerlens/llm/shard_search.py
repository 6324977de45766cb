"""Per-task logic of substring deduplication: search shards, then merge their sorted windows.

Both steps yield rows matching ``FINDINGS_SCHEMA``. A row is either a duplicate byte range of a text, or a
compressed run of sorted windows to be shuffled to the task that merges its bucket.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from ledgerlens.llm.arrays import binary_array, flatten_bytes, is_run_start
from ledgerlens.llm.suffix_arrays import (
    RollingHash,
    build_lcp_array,
    build_suffix_array,
    concat_with_sentinels,
)
from ledgerlens.llm.tasks import Columns

FINDINGS_SCHEMA = (
    "home long, bucket long, run binary, text_key binary, start long, end long"
)

# A task flushes its merged windows once it has buffered this many.
_MAX_BUFFERED_WINDOWS = 1 << 15


class Passage(NamedTuple):
    """A byte slice of a text from offset ``start``. ``buckets`` is 0 if its partition (``home``) fits in one shard."""

    buckets: int
    home: int
    text_key: bytes
    start: int
    data: bytes


class Shard:
    """Passages indexed by one suffix array, where equal windows are adjacent. Identical passages are indexed once."""

    def __init__(self, passages: Sequence[Passage], window: int):
        counts = Counter(passage.data for passage in passages)
        self._copied = [passage for passage in passages if counts[passage.data] > 1]
        passages = list({passage.data: passage for passage in passages}.values())
        self._window = window
        self._data, self._offsets = flatten_bytes(
            pa.array([passage.data for passage in passages])
        )
        self._keys = np.array([passage.text_key for passage in passages], "V16")
        self._starts = np.array([passage.start for passage in passages])
        self._owners = np.repeat(np.arange(len(passages)), np.diff(self._offsets) + 1)
        symbols = concat_with_sentinels(self._data, self._offsets)
        self._order = build_suffix_array(symbols)
        self._equals_previous = build_lcp_array(symbols, self._order, window) == window
        self._is_repeated = np.empty(len(symbols), bool)
        self._is_repeated[self._order] = self._equals_previous | np.append(
            self._equals_previous[1:], False
        )

    def repeats(self) -> Iterator[Columns]:
        """Yield the byte ranges covered by windows that occur more than once within the shard."""
        span_starts, span_ends = (
            np.flatnonzero(np.diff(self._is_repeated, prepend=False)).reshape(-1, 2).T
        )
        passage_indices, _, starts = self._locate(span_starts)
        yield _build_range_rows(
            self._keys[passage_indices],
            starts,
            starts + (span_ends - span_starts) + (self._window - 1),
        )
        if self._copied:
            keys, starts, ends = zip(
                *((p.text_key, p.start, p.start + len(p.data)) for p in self._copied)
            )
            yield _build_range_rows(
                np.array(keys, "V16"), np.array(starts), np.array(ends)
            )

    def sorted_windows(self) -> np.ndarray:
        """Return one record per distinct window, in suffix array order."""
        suffixes = self._order[~self._equals_previous]
        passage_indices, positions, starts = self._locate(suffixes)
        full_windows = np.flatnonzero(
            positions + self._window <= self._offsets[passage_indices + 1]
        )
        run = np.empty(len(full_windows), _record_dtype(self._window))
        windows = np.ndarray(
            len(self._data) - self._window + 1,
            run.dtype["bytes"],
            self._data,
            strides=1,
        )
        run["bytes"] = windows[positions[full_windows]]
        run["hash"] = (
            RollingHash(len(self._data))(self._data, self._window)[
                positions[full_windows]
            ]
            >> 32
        )
        run["text_key"], run["start"] = (
            self._keys[passage_indices[full_windows]],
            starts[full_windows],
        )
        run["is_reported"] = self._is_repeated[suffixes[full_windows]]
        return run

    def _locate(
        self, suffixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each suffix's passage index, byte offset in the shard and byte offset in its source text."""
        passage_indices = self._owners[suffixes]
        positions = suffixes - passage_indices
        return (
            passage_indices,
            positions,
            positions - self._offsets[passage_indices] + self._starts[passage_indices],
        )


class RunMerger:
    """Merges the sorted windows of several shards, and yields the ranges of those found in more than one."""

    def __init__(self):
        self._runs: list[np.ndarray] = []

    def __len__(self) -> int:
        return sum(map(len, self._runs))

    def add(self, run: np.ndarray) -> Iterator[Columns]:
        """Add a run. Runs of similar size are merged eagerly, so each window is copied O(log n) times."""
        self._runs.append(run)
        while len(self._runs) > 1 and len(self._runs[-2]) <= 2 * len(self._runs[-1]):
            yield self._merge_last_two()

    def settle(self) -> Iterator[Columns]:
        while len(self._runs) > 1:
            yield self._merge_last_two()

    def send_on(self, partition_key: int, num_buckets: int) -> Iterator[Columns]:
        """Merge and flush the buffered runs, bucketed by window hash. Each bucket's run stays sorted."""
        yield from self.settle()
        if self._runs:
            run = self._runs.pop()
            order = np.argsort(bucket_ids := run["hash"] % num_buckets, kind="stable")
            bucket_starts = np.flatnonzero(is_run_start(bucket_ids[order]))
            payloads = [
                zstandard.compress(run[rows].tobytes(), 1)
                for rows in np.split(order, bucket_starts[1:])
            ]
            yield [partition_key] * len(payloads), bucket_ids[
                order[bucket_starts]
            ], payloads, *[pa.nulls(len(payloads))] * 3

    def _merge_last_two(self) -> Columns:
        newer, older = self._runs.pop(), self._runs.pop()
        positions = np.searchsorted(older["bytes"], newer["bytes"])
        is_duplicate = (
            older["bytes"][np.minimum(positions, len(older) - 1)] == newer["bytes"]
        )
        matches = positions[is_duplicate]
        unreported = np.concatenate(
            [
                older[matches[~older["is_reported"][matches]]],
                newer[is_duplicate & ~newer["is_reported"]],
            ]
        )
        older["is_reported"][matches] = True
        self._runs.append(
            np.insert(older, positions[~is_duplicate], newer[~is_duplicate])
        )
        return _build_range_rows(
            unreported["text_key"],
            unreported["start"],
            unreported["start"] + older.dtype["bytes"].itemsize,
        )


def search_shards(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[Columns]:
    """Find duplicate ranges within each shard. Passages must be sorted by ``buckets`` and ``home``."""
    passages = (Passage(**row) for batch in batches for row in batch.to_pylist())
    for (num_buckets, partition_key), group in groupby(
        passages, lambda p: (p.buckets, p.home if p.buckets else None)
    ):
        if num_buckets:
            yield from _search_large_home(
                group, partition_key, num_buckets, window, shard_bytes
            )
        else:
            small_partitions = (
                list(partition) for _, partition in groupby(group, attrgetter("home"))
            )
            for shard_passages in _pack_shards(small_partitions, shard_bytes):
                yield from Shard(shard_passages, window).repeats()


def merge_shards(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[Columns]:
    """Find duplicates across shards, passing range rows through. Runs must be sorted by ``home`` and ``bucket``."""
    merger, current_key = RunMerger(), None
    for batch in batches:
        yield batch.filter(batch["run"].is_null()).columns
        for bucket_key, rows in groupby(
            batch.filter(batch["run"].is_valid()).to_pylist(),
            itemgetter("home", "bucket"),
        ):
            if bucket_key != current_key:
                yield from merger.settle()
                merger, current_key = RunMerger(), bucket_key
            for row in rows:
                yield from merger.add(
                    np.frombuffer(
                        bytearray(zstandard.decompress(row["run"])),
                        _record_dtype(window),
                    )
                )
    yield from merger.settle()


def _search_large_home(
    passages: Iterable[Passage],
    partition_key: int,
    num_buckets: int,
    window: int,
    shard_bytes: int,
) -> Iterator[Columns]:
    """Search a multi-shard partition, merging this task's shards map-side to deduplicate before the shuffle."""
    merger = RunMerger()
    for shard_passages in _pack_shards(
        ([passage] for passage in passages), shard_bytes
    ):
        shard = Shard(shard_passages, window)
        yield from shard.repeats()
        yield from merger.add(shard.sorted_windows())
        if len(merger) >= _MAX_BUFFERED_WINDOWS:
            yield from merger.send_on(partition_key, num_buckets)
    yield from merger.send_on(partition_key, num_buckets)


def _pack_shards(
    groups: Iterable[list[Passage]], shard_bytes: int
) -> Iterator[list[Passage]]:
    """Pack passage groups into shards with a target size of ``shard_bytes``, never splitting a group."""
    shard, size = [], 0
    for group in groups:
        group_size = sum(len(passage.data) for passage in group)
        if shard and size + group_size > shard_bytes:
            yield shard
            shard, size = [], 0
        shard += group
        size += group_size
    if shard:
        yield shard


def _record_dtype(window: int) -> np.dtype:
    fields = {
        "bytes": f"S{window}",
        "hash": "<i4",
        "text_key": "V16",
        "start": "<i4",
        "is_reported": "?",
    }
    return np.dtype(list(fields.items()))


def _build_range_rows(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    keys = binary_array(
        np.ascontiguousarray(keys).view(np.uint8),
        np.arange(len(keys) + 1) * keys.itemsize,
    )
    return (
        *[pa.nulls(len(keys))] * 3,
        keys,
        starts.astype(np.int64),
        ends.astype(np.int64),
    )
