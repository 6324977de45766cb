"""Exact token counting with a two-tier map-side lookup.

The first tier is a compact broadcast hash table holding the token counts of the corpus's frequent
pre-tokens. Misses fall back to the second tier, a per-worker cache in front of the tokenizer.
No shuffle is needed: frequent pre-tokens are found by merging summaries of bounded size.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from ledgerlens.llm.arrays import flatten_bytes, sizes_to_offsets
from ledgerlens.llm.frames import materialize, sanitized_text, with_struct_fields
from ledgerlens.llm.pre_tokens import ID_BYTES, CachedEncoder, split_pre_tokens
from ledgerlens.llm.tasks import (
    Columns,
    WorkerSingleton,
    apply_batch_udf,
    map_batches,
    slices_by_bytes,
)

# A hash table key packs the pre-token's bytes and length into two machine words.
MAX_KEY_BYTES = 15
SUMMARIES_PER_MERGE = 32

_SUMMARY_SCHEMA = "pre_token binary, n long"
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)

Counts = tuple[pa.Array, np.ndarray]


class TokenCountTable:
    """Linear-probing hash table from distinct short pre-tokens to token counts, with exact keys and 17 bytes per slot."""

    def __init__(self, pre_tokens: pa.Array, token_counts: np.ndarray):
        self._bits = max(1, (2 * len(pre_tokens) - 1).bit_length())
        self._keys = np.zeros((1 << self._bits, 2), np.uint64)
        self._lengths = np.full(1 << self._bits, -1, np.int8)
        keys = _keys_of(pre_tokens)
        pending = np.arange(len(keys))
        slots = self._first_slots(keys)
        while len(pending):
            first_per_slot = np.unique(slots, return_index=True)[1]
            inserted = first_per_slot[self._lengths[slots[first_per_slot]] < 0]
            self._keys[slots[inserted]], self._lengths[slots[inserted]] = (
                keys[pending[inserted]],
                token_counts[pending[inserted]],
            )
            pending = np.delete(pending, inserted)
            slots = (np.delete(slots, inserted) + 1) % len(self._lengths)

    def get(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or -1 if it is not in the table."""
        keys = _keys_of(pre_tokens)
        token_counts = np.full(len(keys), -1, np.int64)
        pending = np.arange(len(keys))
        slots = self._first_slots(keys)
        while len(pending):
            key_diff = self._keys.take(slots, axis=0) ^ keys.take(pending, axis=0)
            slot_values = self._lengths[slots]
            is_hit = (key_diff[:, 0] | key_diff[:, 1]) == 0
            token_counts[pending[is_hit]] = slot_values[is_hit]
            is_collision = ~is_hit & (slot_values >= 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._lengths)
        return token_counts

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys @ _HASH_MULTIPLIERS >> np.uint64(64 - self._bits)).astype(np.int64)


def count_tokens(
    docs: DataFrame, tokenizer: bytes, table_entries: int = 1 << 18
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text. ``tokenizer`` is the content of a ``tokenizers`` file.

    No BOS or EOS token is added, and a special token's string counts as that token. Null and empty
    texts have zero tokens. ``table_entries`` limits the broadcast size and affects only performance.
    Every row is counted, including duplicates. An existing ``n_tokens`` column is overwritten, all other
    columns pass through, and empty input produces empty output.
    """
    encoder = CachedEncoder(tokenizer)
    frequent_pre_tokens = find_frequent_pre_tokens(docs, table_entries)
    table = TokenCountTable(frequent_pre_tokens, _lengths(encoder, frequent_pre_tokens))
    lookup_tiers = WorkerSingleton(
        docs.sparkSession, lambda: (table, CachedEncoder(tokenizer))
    )

    def count_batch_tokens(texts: pa.Array) -> Columns:
        lookup_table, fallback_encoder = lookup_tiers.get()
        pre_tokens = split_pre_tokens(texts)
        token_counts = lookup_table.get(pre_tokens.distinct)
        misses = np.flatnonzero(token_counts < 0)
        token_counts[misses] = _lengths(
            fallback_encoder, pre_tokens.distinct.take(misses)
        )
        return [
            np.diff(
                sizes_to_offsets(token_counts[pre_tokens.codes])[pre_tokens.offsets]
            )
        ]

    return with_struct_fields(
        docs, apply_batch_udf(count_batch_tokens, "n_tokens long", sanitized_text())
    )


def find_frequent_pre_tokens(docs: DataFrame, capacity: int) -> pa.Array:
    """Return up to ``capacity`` short pre-tokens, including all with a relative frequency above ``1 / capacity``.

    Each partition builds a heavy-hitters summary (Misra and Gries, 1982), and the summaries are merged by tree reduction.
    """
    texts_df = docs.select(sanitized_text())
    num_partitions = texts_df.rdd.getNumPartitions()
    summaries_df = map_batches(
        texts_df,
        lambda batches: _summarize(_count_slices(batches), capacity),
        _SUMMARY_SCHEMA,
    )
    while num_partitions > 1:
        num_partitions = -(-num_partitions // SUMMARIES_PER_MERGE)
        summaries_df = map_batches(
            materialize(summaries_df).coalesce(num_partitions),
            partial(_merge, capacity=capacity),
            _SUMMARY_SCHEMA,
        )
    return summaries_df.toArrow()["pre_token"].combine_chunks()


def _count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Counts]:
    for pre_tokens in (
        split_pre_tokens(batch[0][rows])
        for batch in batches
        for rows in slices_by_bytes(batch[0])
    ):
        short_indices = np.flatnonzero(
            pc.binary_length(pre_tokens.distinct).to_numpy() <= MAX_KEY_BYTES
        )
        yield pre_tokens.distinct.take(short_indices), np.bincount(pre_tokens.codes)[
            short_indices
        ]


def _merge(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[Counts]:
    return _summarize(
        ((batch["pre_token"], batch["n"].to_numpy()) for batch in batches), capacity
    )


def _summarize(summaries: Iterable[Counts], capacity: int) -> Iterator[Counts]:
    buffer = []
    for summary in summaries:
        buffer.append(summary)
        if sum(len(counts) for _, counts in buffer) > 3 * capacity:
            buffer = [_merge_summaries(buffer, capacity)]
    if buffer:
        yield _merge_summaries(buffer, capacity)


def _merge_summaries(summaries: list[Counts], capacity: int) -> Counts:
    """Sum the counts per pre-token, subtract the largest total outside the top ``capacity``, and keep positive totals."""
    pre_tokens, counts = zip(*summaries)
    encoded = pa.concat_arrays(pre_tokens).dictionary_encode()
    totals = np.bincount(encoded.indices.to_numpy(), np.concatenate(counts)).astype(
        np.int64
    )
    if len(totals) > capacity:
        totals -= np.partition(totals, -capacity - 1)[-capacity - 1]
    return encoded.dictionary.filter(totals > 0), totals[totals > 0]


def _lengths(encoder: CachedEncoder, pre_tokens: pa.Array) -> np.ndarray:
    return (
        np.fromiter(map(len, encoder.encode_pre_tokens(pre_tokens)), np.int64)
        // ID_BYTES
    )


def _keys_of(pre_tokens: pa.Array) -> np.ndarray:
    """Build keys from each pre-token's zero-padded bytes and length. Oversized pre-tokens get a length that matches no entry."""
    data, offsets = flatten_bytes(pre_tokens)
    width = MAX_KEY_BYTES + 1
    sizes = np.minimum(np.diff(offsets), width)
    keys = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        offsets[:-1]
    ]
    keys *= np.tri(width + 1, width, -1, np.uint8).take(sizes, axis=0)
    keys[:, -1] = sizes
    return keys.view(np.uint64)
