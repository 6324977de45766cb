"""Greedy BPE merging, which selects the model's native path through the piece lattice.

Within each word, the adjacent pair that forms the highest-scoring piece is merged, leftmost first on
ties, until no mergeable pairs remain. Maximizing a sum of piece scores cannot reproduce this result.
"""

from collections.abc import Mapping
from heapq import heappop, heappush

import numpy as np
import pandas as pd

from ledgerlens.llm.arrays import sizes_to_offsets, ranges

NO_PIECE = -1
# Vectorized merging takes one pass per merge, so longer words use a per-word heap, which gives the same result.
LONG_WORD_THRESHOLD = 128

_POSITION_BITS = 32


class BpeMerges:
    """BPE merge rules built from a piece-to-id mapping (``ids``) and the model's raw score per id (``scores``)."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray, unknown_id: int):
        self._size = len(scores)
        self._joined = {
            ids[piece[:split_pos]] * self._size + ids[piece[split_pos:]]: id_
            for piece, id_ in ids.items()
            for split_pos in range(1, len(piece))
            if piece[:split_pos] in ids and piece[split_pos:] in ids
        }
        code_point_to_id = {
            ord(piece): id_ for piece, id_ in ids.items() if len(piece) == 1
        }
        # A lookup miss returns index -1, so the last element of each table is its default value.
        self._pairs, self._pair_ids = pd.Index(list(self._joined)), np.array(
            [*self._joined.values(), NO_PIECE]
        )
        self._characters = pd.Index(list(code_point_to_id))
        self._character_ids = np.array([*code_point_to_id.values(), unknown_id])
        self._ranks = np.append(np.unique(-scores, return_inverse=True)[1], self._size)

    def apply(self, code_points: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
        """Apply the merges and return the id of the piece ending at each position, or ``NO_PIECE``.

        Each word must start with a sentinel that is not in the vocabulary.
        """
        piece_ids = self._character_ids[
            self._characters.get_indexer(code_points.astype(np.int64))
        ]
        word_lengths = np.diff(word_starts, append=len(code_points))
        is_long = word_lengths > LONG_WORD_THRESHOLD
        for start, stop in zip(
            word_starts[is_long], (word_starts + word_lengths)[is_long]
        ):
            piece_ids[start:stop] = self._merge_alone(piece_ids[start:stop].tolist())
        self._merge_side_by_side(
            piece_ids, word_starts[~is_long], word_lengths[~is_long]
        )
        return piece_ids

    def _merge_side_by_side(
        self, piece_ids: np.ndarray, word_starts: np.ndarray, word_lengths: np.ndarray
    ) -> None:
        positions = ranges(word_starts, word_lengths)
        candidate_ids = self._join(
            piece_ids[positions], np.roll(piece_ids[positions], -1)
        )
        while len(positions):
            priorities = self._ranks[candidate_ids] << _POSITION_BITS | np.arange(
                len(positions)
            )
            best_indices = np.minimum.reduceat(
                priorities, sizes_to_offsets(word_lengths)[:-1]
            ) % (1 << _POSITION_BITS)
            can_merge = candidate_ids[best_indices] != NO_PIECE
            left = best_indices[can_merge]
            merged_ids = candidate_ids[left]
            candidate_ids[left - 1] = self._join(
                piece_ids[positions[left - 1]], merged_ids
            )
            candidate_ids[left + 1] = self._join(
                merged_ids, piece_ids[positions.take(left + 2, mode="wrap")]
            )
            piece_ids[positions[left]], piece_ids[positions[left + 1]] = (
                NO_PIECE,
                merged_ids,
            )
            keep_mask = np.repeat(can_merge, word_lengths)
            keep_mask[left] = False
            positions = positions[keep_mask]
            candidate_ids = candidate_ids[keep_mask]
            word_lengths = word_lengths[can_merge] - 1

    def _merge_alone(self, piece_ids: list[int]) -> list[int]:
        prev_positions = list(range(-1, len(piece_ids)))
        next_positions = list(range(1, len(piece_ids) + 1))
        heap = []

        def get_merged_id(left: int) -> int | None:
            if piece_ids[left] == NO_PIECE or next_positions[left] == len(piece_ids):
                return None
            return self._joined.get(
                piece_ids[left] * self._size + piece_ids[next_positions[left]]
            )

        def push_candidate(left: int) -> None:
            if (merged_id := get_merged_id(left)) is not None:
                heappush(heap, (self._ranks.item(merged_id), left, merged_id))

        for position in range(len(piece_ids)):
            push_candidate(position)
        while heap:
            _, left, merged_id = heappop(heap)
            if get_merged_id(left) == merged_id:
                previous = prev_positions[left]
                right = next_positions[left]
                (
                    piece_ids[left],
                    piece_ids[right],
                    prev_positions[right],
                    next_positions[previous],
                ) = (NO_PIECE, merged_id, previous, right)
                push_candidate(previous)
                push_candidate(right)
        return piece_ids

    def _join(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return self._pair_ids[
            self._pairs.get_indexer(left_ids * self._size + right_ids)
        ]
