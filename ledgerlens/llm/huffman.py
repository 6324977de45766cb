"""A canonical, length-limited Huffman code for token ids."""

from functools import cached_property

import numpy as np

from ledgerlens.llm.arrays import is_run_start, sizes_to_offsets

# Capped because the decoder reads byte-aligned 32-bit words and its lookup table has 2 ** length entries.
MAX_CODE_LENGTH = 24


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Return optimal code lengths of at most ``max_length`` bits, with 0 for unused ids.

    Uses package-merge (Larmore and Hirschberg, 1990). Starting at the deepest level, items are packaged
    in pairs and merged with the ids to form the next level. An id's code length is the number of levels
    at which it is selected.
    """
    used_ids = np.flatnonzero(counts)
    if not max(1, (len(used_ids) - 1).bit_length()) <= max_length <= MAX_CODE_LENGTH:
        raise ValueError(
            f"the longest code must have enough bits for {len(used_ids)} ids, and {MAX_CODE_LENGTH} at most"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights, leaf_masks = np.zeros(0, np.int64), []
    for _ in range(max_length):
        weights = np.concatenate([counts[used_ids], weights[:-1:2] + weights[1::2]])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaf_masks.append(order < len(used_ids))
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(1, 2 * len(used_ids) - 2)
    for is_leaf in reversed(leaf_masks):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code. Codes are assigned by length and then id, so the lengths fully define them."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._table_entries = 1 << (self._width - lengths[self._ids].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[self._ids] = sizes_to_offsets(self._table_entries)[
            :-1
        ].astype(np.uint64) << (64 - self._width)

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Return the encoded bytes, most significant bit first, and the bit offset of each block of ``block_size`` ids."""
        bit_offsets = sizes_to_offsets(self.lengths.take(ids))
        shifted_codes = self._left_aligned.take(ids) >> (bit_offsets[:-1] & 31).view(
            np.uint64
        )
        # Codes are shorter than 32 bits, so a code starts in every word and spans at most two words.
        packed_codes = np.bitwise_or.reduceat(
            shifted_codes, np.flatnonzero(is_run_start(bit_offsets[:-1] >> 5))
        )
        words = np.zeros(len(packed_codes) + 1, np.uint32)
        words[:-1] = packed_codes >> 32
        words[1:] |= packed_codes.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (bit_offsets[-1] + 7) // 8],
            bit_offsets[:-1:block_size],
        )

    def decode(
        self, payload: np.ndarray, block_offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode one row of ``block_size`` ids per bit offset, vectorized across blocks. Short blocks are padded."""
        padded = np.append(
            payload, np.zeros(block_size * self._width // 8 + 8, np.uint8)
        )
        words_by_offset = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        bit_offsets = block_offsets.astype(np.int64)
        entries = np.empty((block_size, len(block_offsets)), np.uint32)
        for row in entries:
            prefixes = words_by_offset.take(bit_offsets >> 3) >> (
                32 - self._width - (bit_offsets & 7)
            ) & (len(self._table) - 1)
            row[:] = self._table.take(prefixes)
            bit_offsets += row & 31
        return np.ascontiguousarray((entries >> 5).T)

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table indexed by the next ``_width`` bits. Each entry packs a token id and its 5-bit code length."""
        entries = np.repeat(
            self._ids << 5 | self.lengths[self._ids], self._table_entries
        ).astype(np.uint32)
        return np.pad(entries, (0, (1 << self._width) - len(entries)))
