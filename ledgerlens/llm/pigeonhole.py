"""Hamming search planning based on the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into ``m`` partitions and assign each a threshold of at least -1, so that the thresholds sum
to ``distance - m + 1``. Any two fingerprints within ``distance`` are then within the threshold of at least
one partition. This holds for any such allocation, so each fingerprint uses its own lowest-cost thresholds.
Estimates only affect the cost of a search, never its results.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np

FINGERPRINT_BITS = 64
# Partitions are split into blocks of at most this many bits. Per-block histograms estimate candidate counts.
BLOCK_BITS = 11
# Shuffling and joining one probe costs about as much as verifying this many candidates.
PROBE_COST = 100

BitPartition = tuple[int, ...]


def bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def group_correlated_bits(
    cooccurrence: np.ndarray, total: int, num_partitions: int
) -> list[BitPartition]:
    """Partition the bits, given how often each pair of bits is set together among ``total`` fingerprints.

    Each partition greedily adds the bit most correlated with it. This concentrates skew in a few
    partitions, where a fingerprint with a frequent value can avoid it by using a low threshold.
    """
    frequencies = cooccurrence / max(total, 1)
    covariance = frequencies - np.outer(frequencies.diagonal(), frequencies.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddev, stddev))
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for size in map(len, np.array_split(unassigned, num_partitions)):
        bits = []
        while len(bits) < size:
            bits.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, bits or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(tuple(bits))
    return partitions


def block_histograms(
    fingerprints: np.ndarray, partitions: Sequence[BitPartition]
) -> np.ndarray:
    """Return a histogram of each block's values, one row per block."""
    blocks = (
        block for partition in partitions for block in _split_into_blocks(partition)
    )
    return np.stack(
        [
            np.bincount(_project(fingerprints, block), minlength=1 << BLOCK_BITS)
            for block in blocks
        ]
    )


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Compute the minimum-cost thresholds by dynamic programming, indexed by partition and fingerprint.

    ``costs[p, f, t + 1]`` is the cost of threshold ``t`` in partition ``p`` for fingerprint ``f``.
    The thresholds, each plus one, must sum to the last index of the threshold axis.
    """
    _, num_fingerprints, width = costs.shape
    min_costs, backpointers = costs[0], []
    for partition_costs in costs[1:]:
        options = np.full((width, num_fingerprints, width), np.inf)
        for allocated in range(width):
            options[allocated, :, allocated:] = (
                min_costs[:, : width - allocated] + partition_costs[:, [allocated]]
            )
        min_costs = options.min(axis=0)
        backpointers.append(options.argmin(axis=0))
    remaining = np.full(num_fingerprints, width - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.insert(0, backpointer[np.arange(num_fingerprints), remaining])
        remaining = remaining - allocations[0]
    return np.stack([remaining, *allocations]) - 1


@dataclass(frozen=True)
class SearchPlan:
    """Maps fingerprints to the cells they are indexed in and probe. A *cell* is a (partition, value) join key."""

    partitions: Sequence[BitPartition]
    distance: int
    total: int
    # For each block, value and distance: the fraction of all fingerprints at that distance from the value.
    shares: dict[BitPartition, np.ndarray]

    @classmethod
    def of(
        cls, partitions: Sequence[BitPartition], distance: int, histograms: np.ndarray
    ) -> "SearchPlan":
        total = int(histograms[0].sum())
        values = np.arange(1 << BLOCK_BITS, dtype=np.uint16)
        distances = np.bitwise_count(values[:, None] ^ values)
        fractions = np.stack(
            [
                histograms / max(total, 1) @ (distances == radius)
                for radius in range(distance + 1)
            ],
            axis=2,
        )
        blocks = (
            block for partition in partitions for block in _split_into_blocks(partition)
        )
        return cls(partitions, distance, total, dict(zip(blocks, fractions)))

    def filings(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index entries as (cells, fingerprints) arrays. Each fingerprint has one cell per partition."""
        for partition_idx in range(len(self.partitions)):
            yield self._cells(fingerprints, partition_idx), fingerprints

    def probes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield probes as (cells, fingerprints) arrays. Every neighbour is indexed in at least one probed cell."""
        costs = np.stack(
            [self._costs(fingerprints, partition) for partition in self.partitions]
        )
        for partition_idx, thresholds in enumerate(allocate_thresholds(costs)):
            base_cells, width = self._cells(fingerprints, partition_idx), len(
                self.partitions[partition_idx]
            )
            for radius in range(min(thresholds.max(), width) + 1):
                flip_masks = np.array(
                    [
                        sum(1 << bit for bit in bits)
                        for bits in combinations(range(width), radius)
                    ]
                )
                probe_rows = np.flatnonzero(thresholds >= radius)
                for rows in np.array_split(
                    probe_rows, 1 + (len(probe_rows) * len(flip_masks) >> 20)
                ):
                    yield (base_cells[rows, None] ^ flip_masks).ravel(), np.repeat(
                        fingerprints[rows], len(flip_masks)
                    )

    def _cells(self, fingerprints: np.ndarray, partition_idx: int) -> np.ndarray:
        return _project(fingerprints, self.partitions[partition_idx]) | (
            partition_idx << FINGERPRINT_BITS // 2
        )

    def _costs(self, fingerprints: np.ndarray, partition: BitPartition) -> np.ndarray:
        """Estimate the probe and candidate verification cost of each threshold, assuming independent blocks."""
        width = self.distance + 1
        distance_pmf = np.tile(np.eye(1, width), (len(fingerprints), 1))
        for block in _split_into_blocks(partition):
            block_pmf = self.shares[block][_project(fingerprints, block)]
            prev_pmf = distance_pmf
            distance_pmf = np.zeros_like(prev_pmf)
            for distance in range(width):
                distance_pmf[:, distance:] += (
                    prev_pmf[:, : width - distance] * block_pmf[:, [distance]]
                )
        probe_counts = np.array(
            [_hamming_ball_size(len(partition), radius) for radius in range(width)]
        )
        return np.pad(
            self.total * distance_pmf.cumsum(axis=1) + PROBE_COST * probe_counts,
            [(0, 0), (1, 0)],
        )


def choose_partition_count(total: int, distance: int) -> int:
    """Choose three partitions, or two if 21-bit partitions yield so many candidates that wider probing is cheaper."""

    def estimate_cost(num_partitions: int) -> float:
        width = FINGERPRINT_BITS // num_partitions
        num_probes = sum(
            _hamming_ball_size(width, len(part) - 1)
            for part in np.array_split(range(distance + 1), num_partitions)
        )
        return num_probes * (PROBE_COST + total / 2**width)

    return min((3, 2), key=estimate_cost)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, distance) for distance in range(radius + 1))


def _split_into_blocks(partition: BitPartition) -> list[BitPartition]:
    return [
        partition[start : start + BLOCK_BITS]
        for start in range(0, len(partition), BLOCK_BITS)
    ]


def _project(fingerprints: np.ndarray, bits: BitPartition) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )
