"""Per-partition exact deduplication, resolving hash collisions by chaining and byte comparison.

An *entry* represents a group of duplicate texts. It holds the retained row, and ``link`` is its index
in the collision chain of distinct texts with the same hash. A *member page* has a null ``row`` and lists
some of the documents that belong to the entry with the same hash and link.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from ledgerlens.llm.arrays import list_array, sizes_to_offsets
from ledgerlens.llm.tasks import Columns, slices_by_bytes

HASH_BITS = 63


def without_whitespace(text: bytes) -> bytes:
    return text.translate(None, b" \t\n\v\f\r")


@dataclass(frozen=True)
class TextEquality:
    """Compares texts by their normalized bytes. Lowering ``hash_bits`` only lengthens the collision chains."""

    normalize: Callable[[bytes], bytes] = without_whitespace
    hash_bits: int = HASH_BITS

    def keys(self, texts: pa.Array) -> list[bytes]:
        return [
            self.normalize(text or b"")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]

    def hash(self, key: bytes) -> int:
        return (
            xxh3_64_intdigest(key)
            >> (64 - self.hash_bits)
            << (HASH_BITS - self.hash_bits)
        )


@dataclass
class _DuplicateGroup:
    key: bytes
    hash: int
    link: int
    rows: list[int] = field(default_factory=list)


def collapse_copies(
    batches: Iterator[pa.RecordBatch], equality: TextEquality
) -> Iterator[Columns]:
    """Deduplicate each batch before the shuffle, emitting one entry per distinct text with its member list."""
    for batch in batches:
        groups = _group_duplicates(batch, equality)
        member_rows = batch.select(["doc_id", "arrival"]).take(
            [row_index for group in groups for row_index in group.rows]
        )
        members = list_array(
            member_rows.to_struct_array(),
            sizes_to_offsets([len(group.rows) for group in groups]),
        )
        yield _replace_columns(_entries(batch, groups), members=members).columns


def fill_buckets(
    batches: Iterator[pa.RecordBatch], equality: TextEquality
) -> Iterator[Columns]:
    """Merge a key range's entries into one per distinct text, and emit their member lists as member pages.

    Input must be sorted by hash, with stored entries first and in link order, so existing links stay stable.
    Interleaved marker rows with a non-null ``bucket`` indicate where each bucket starts. Only the last
    hash's chain is buffered between chunks, regardless of the size of the range or of a duplicate group.
    """
    pending_chain = []
    for chunk in (
        batch[row_slice]
        for batch in _forward_fill_buckets(batches)
        for row_slice in slices_by_bytes(_get_texts(batch))
    ):
        chunk = pa.concat_batches([*pending_chain, chunk])
        groups = _group_duplicates(chunk, equality)
        links = np.empty(len(chunk), np.int32)
        for group in groups:
            links[group.rows] = group.link
        yield _replace_columns(chunk, link=links, row=[None] * len(chunk)).filter(
            chunk["members"].is_valid()
        ).columns

        digests = [sha256(group.key).hexdigest() for group in groups]
        entries = _replace_columns(
            _entries(chunk, groups), members=[None] * len(groups), text_sha256=digests
        )
        entries = _replace_columns(entries, link=[group.link for group in groups])
        is_pending = pc.equal(entries["hash"], chunk["hash"][-1])
        yield entries.filter(pc.invert(is_pending)).columns
        pending_chain = [entries.filter(is_pending)]
    yield from (entries.columns for entries in pending_chain)


def _forward_fill_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buckets = pa.nulls(1, pa.int64())
    for batch in batches:
        buckets = pc.fill_null_forward(
            pa.concat_arrays([buckets[-1:], batch["bucket"]])
        )
        yield _replace_columns(batch, bucket=buckets[1:]).filter(
            batch["bucket"].is_null()
        )


def _group_duplicates(
    batch: pa.RecordBatch, equality: TextEquality
) -> list[_DuplicateGroup]:
    chains: dict[int, list[_DuplicateGroup]] = {}
    for row_index, key in enumerate(equality.keys(_get_texts(batch))):
        key_hash = equality.hash(key)
        chain = chains.setdefault(key_hash, [])
        group = next((group for group in chain if group.key == key), None)
        if group is None:
            chain.append(group := _DuplicateGroup(key, key_hash, link=len(chain)))
        group.rows.append(row_index)
    return [group for chain in chains.values() for group in chain]


def _entries(batch: pa.RecordBatch, groups: list[_DuplicateGroup]) -> pa.RecordBatch:
    """Build one entry per group, preferring the most code points, then the smallest id, then the earliest arrival."""
    rows = batch.select(["length", "doc_id", "arrival", "group_size"]).to_pylist()
    sort_keys = [
        (
            -row["length"],
            row["doc_id"] is None,
            row["doc_id"] or 0,
            *row["arrival"].values(),
        )
        for row in rows
    ]
    return _replace_columns(
        batch.take([min(group.rows, key=sort_keys.__getitem__) for group in groups]),
        hash=[group.hash for group in groups],
        size=[len(group.key) for group in groups],
        group_size=[
            sum(rows[row_index]["group_size"] for row_index in group.rows)
            for group in groups
        ],
    )


def _get_texts(batch: pa.RecordBatch) -> pa.Array:
    return batch["row"].field("text")


def _replace_columns(batch: pa.RecordBatch, **columns: object) -> pa.RecordBatch:
    for name, values in columns.items():
        schema_field = batch.schema.field(name)
        batch = batch.set_column(
            batch.schema.get_field_index(name),
            schema_field,
            pa.array(values, schema_field.type),
        )
    return batch
