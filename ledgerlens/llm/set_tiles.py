"""Per-task logic of the Jaccard join: compare probe sets (``visitors``) with a tile's indexed sets (``filed``).

Each element of a set flips one hashed bit of its *bitmap*. Two bitmaps differ only at bits flipped by an
element of exactly one set, so their Hamming distance gives an upper bound on the overlap (Sandes et al.,
2020). Exact intersections are computed only for pairs that pass this filter.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerlens.llm.arrays import sizes_to_offsets, ranges
from ledgerlens.llm.tasks import Columns

_BITS_PER_ELEMENT = 4
_ROWS_PER_BATCH = 1 << 14


class Sets(NamedTuple):
    """Sets stored as concatenated sorted hash arrays, each with a label and a weight (1 by default)."""

    labels: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray
    elements: np.ndarray

    @classmethod
    def of(cls, records: pa.StructArray) -> "Sets":
        labels = records.field("label").to_numpy().copy()
        shingles = records.field("shingles")
        weights = (
            records.field("weight").to_numpy()
            if "weight" in records.type.names
            else np.ones_like(labels)
        )
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        return cls(
            labels,
            weights,
            sizes,
            sizes_to_offsets(sizes),
            shingles.flatten().to_numpy(),
        )

    def at(self, idx: int) -> np.ndarray:
        return self.elements[self.offsets[idx] : self.offsets[idx + 1]]

    def bitmaps(self, num_words: int) -> np.ndarray:
        """Build each set's bitmap as a row of ``num_words`` 64-bit words."""
        bits = self.elements % (64 * num_words) + np.repeat(
            np.arange(len(self.sizes)) * 64 * num_words, self.sizes
        )
        bitmaps = np.zeros(len(self.sizes) * num_words, np.uint64)
        np.bitwise_xor.at(
            bitmaps, bits >> 6, np.uint64(1) << (bits & 63).astype(np.uint64)
        )
        return bitmaps.reshape(-1, num_words)


def similar_pairs(
    visitors: Sets, filed: Sets, percent: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield both labels and the intersection and union sizes of each similar pair where the probe label is larger."""
    for probe_idx, candidates in generate_candidates(visitors, filed, percent):
        lower_candidates = candidates[
            filed.labels[candidates] < visitors.labels[probe_idx]
        ]
        for match_idx, overlap, union in zip(
            *_verify_candidates(
                visitors.at(probe_idx), filed, lower_candidates, percent
            )
        ):
            yield filed.labels[match_idx], visitors.labels[probe_idx], overlap, union


def linked_weights(
    visitors: Sets, filed: Sets, percent: int
) -> Iterator[tuple[int, int]]:
    """Yield each probe set's label and the total weight of similar sets with a different label, if there are any."""
    for probe_idx, candidates in generate_candidates(visitors, filed, percent):
        cross_label_candidates = candidates[
            filed.labels[candidates] != visitors.labels[probe_idx]
        ]
        matches, _, _ = _verify_candidates(
            visitors.at(probe_idx), filed, cross_label_candidates, percent
        )
        if len(matches):
            yield visitors.labels[probe_idx], filed.weights[matches].sum()


def connecting_pairs(
    visitors: Sets, filed: Sets, percent: int
) -> Iterator[tuple[int, int]]:
    """Yield label pairs that form a spanning forest of the similarity graph. Equal labels are already connected."""
    for probe_idx, candidates in generate_candidates(visitors, filed, percent):
        probe_label = visitors.labels[probe_idx]
        while len(candidates := candidates[filed.labels[candidates] != probe_label]):
            overlap, union = _intersection_and_union(
                visitors.at(probe_idx), filed.at(candidates[0])
            )
            if 100 * overlap >= percent * union:
                match_label = filed.labels[candidates[0]]
                yield probe_label, match_label
                for labels in (visitors.labels, filed.labels):
                    labels[labels == probe_label] = match_label
                probe_label = match_label
            candidates = candidates[1:]


def generate_candidates(
    visitors: Sets, filed: Sets, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe set's index and the candidates that pass the size and bitmap filters, nearest first."""
    num_words = -(-_BITS_PER_ELEMENT * int(filed.sizes.max()) // 64)
    indexed_bitmaps = filed.bitmaps(num_words)
    for probe_idx, (size, bitmap) in enumerate(
        zip(visitors.sizes, visitors.bitmaps(num_words))
    ):
        distances = np.bitwise_count(indexed_bitmaps ^ bitmap).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            (filed.sizes + size - distances) // 2, np.minimum(filed.sizes, size)
        )
        candidates = np.flatnonzero(
            100 * max_overlap >= percent * (filed.sizes + size - max_overlap)
        )
        yield probe_idx, candidates[np.argsort(distances[candidates], kind="stable")]


def compare_meetings(
    compare: Callable, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Apply ``compare`` to each row's ``visitors`` and ``filed``, yielding the results in batches of bounded size."""
    results = []
    for batch in batches:
        for probe_sets, indexed_sets in zip(batch["visitors"], batch["filed"]):
            results += compare(
                Sets.of(probe_sets.values), Sets.of(indexed_sets.values), percent
            )
            if len(results) >= _ROWS_PER_BATCH:
                yield np.array(results, np.int64).T
                results = []
    if results:
        yield np.array(results, np.int64).T


def _verify_candidates(
    probe_set: np.ndarray, filed: Sets, candidates: np.ndarray, percent: int
) -> tuple[np.ndarray, ...]:
    """Return the candidates similar to ``probe_set`` and their intersection and union sizes, in one batched search."""
    sizes = filed.sizes[candidates]
    cumulative_hits = sizes_to_offsets(
        _is_in(filed.elements[ranges(filed.offsets[candidates], sizes)], probe_set)
    )
    overlap = np.diff(cumulative_hits[sizes_to_offsets(sizes)])
    union = sizes + len(probe_set) - overlap
    is_similar = 100 * overlap >= percent * union
    return candidates[is_similar], overlap[is_similar], union[is_similar]


def _intersection_and_union(left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
    overlap = np.count_nonzero(_is_in(left, right))
    return overlap, len(left) + len(right) - overlap


def _is_in(elements: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    return (
        sorted_set.take(np.searchsorted(sorted_set, elements), mode="clip") == elements
    )
