"""Suffix arrays, longest common prefix (LCP) arrays and rolling hashes for a single shard."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgerlens.llm.arrays import is_run_start

# A suffix index and two ranks must fit in one 63-bit sort key.
MAX_SYMBOLS = 1 << 21

_LANE_LENGTH = 64
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def concat_with_sentinels(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate the texts, ending each with a unique sentinel that sorts below all bytes and terminates any match."""
    num_texts = len(offsets) - 1
    symbols = (
        data.astype(np.int16 if num_texts + 256 < 1 << 15 else np.int32) + num_texts
    )
    return np.insert(symbols, offsets[1:], np.arange(num_texts))


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling (Larsson and Sadakane, 2007). The last symbol must be unique.

    Suffixes that share their first ``depth`` symbols form a group, ranked by its position in the
    array. Each pass sorts within groups by the rank ``depth`` symbols ahead, which doubles the
    depth. A suffix in a singleton group is in its final position and is skipped in later passes.
    """
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"a shard holds at most {MAX_SYMBOLS} symbols")
    index_bits = (size - 1).bit_length()
    symbol_bits = max(1, int(symbols.max()).bit_length())
    depth = (63 - index_bits) // symbol_bits
    padded = np.append(symbols, np.zeros(depth, symbols.dtype))
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys = keys << symbol_bits | padded[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    positions = suffixes = np.arange(size)
    while len(positions):
        keys = keys << index_bits | suffixes
        keys.sort()
        suffixes = keys & ((1 << index_bits) - 1)
        is_group_start = is_run_start(keys >> index_bits)
        group_ranks = np.maximum.accumulate(positions * is_group_start)
        ranks[suffixes] = group_ranks
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        positions = positions[unsorted]
        suffixes = suffixes[unsorted]
        keys = group_ranks[unsorted] << index_bits | ranks[suffixes + depth]
        depth *= 2
    suffix_array[ranks] = np.arange(size)
    return suffix_array


def build_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, capped at ``max_lcp``.

    In text order, the LCP drops by at most one from one suffix to the next, so each comparison resumes from
    that bound (Kasai et al., 2001). The scan is vectorized by splitting the text into lanes that advance in lockstep.
    """
    size = len(symbols)
    padded = np.append(symbols, np.full(2 * max_lcp + 1, -1, symbols.dtype))
    predecessors = np.empty(size, np.int64)
    lengths = np.empty(size, np.int64)
    predecessors[suffix_array] = np.append(size, suffix_array[:-1])
    views = [
        sliding_window_view(padded, width) for width in (min(16, max_lcp), max_lcp)
    ]
    lcp = np.zeros(-(-size // _LANE_LENGTH), np.int64)
    for step in range(min(_LANE_LENGTH, size)):
        starts = np.arange(step, size, _LANE_LENGTH)
        prev_starts = predecessors[step::_LANE_LENGTH]
        lcp = np.maximum(lcp[: len(starts)] - 1, 0)
        is_match = padded[starts + lcp] == padded[prev_starts + lcp]
        lcp += is_match
        lanes = np.flatnonzero(is_match & (lcp < max_lcp))
        for view in views:
            mismatches = (
                view[starts[lanes] + lcp[lanes]]
                != view[prev_starts[lanes] + lcp[lanes]]
            )
            has_mismatch = mismatches.any(axis=1)
            lcp[lanes] += np.where(
                has_mismatch, mismatches.argmax(axis=1), view.shape[1]
            )
            lanes = lanes[~has_mismatch]
        lengths[step::_LANE_LENGTH] = lcp = np.minimum(lcp, max_lcp)
    return lengths[suffix_array]


class RollingHash:
    """Polynomial rolling hash of all fixed-length substrings, for inputs of up to ``capacity`` bytes."""

    def __init__(self, capacity: int):
        self._powers = np.cumprod(
            np.full(capacity, _HASH_MULTIPLIER, np.uint64)
        ) * np.uint64(_HASH_MULTIPLIER)
        self._inverses = np.cumprod(
            np.full(capacity, pow(_HASH_MULTIPLIER, -1, 1 << 64), np.uint64)
        )

    def __call__(self, data: np.ndarray, length: int) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._powers[: len(data)] * data, out=prefix_sums[1:])
        return (
            (prefix_sums[length:] - prefix_sums[:-length])
            * self._inverses[: len(prefix_sums) - length]
        ).view(np.int64)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
