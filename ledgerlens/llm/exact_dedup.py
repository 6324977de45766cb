"""Exact deduplication using an extendible hash index on shared storage.

The index stores one canonical row per distinct text, in the bucket selected by the leading bits
of its hash::

    <root>/directory/v2-3f9c01ab/...                 directory slots, one file per hash range partition
    <root>/pages_2/v2-3f9c01ab/kind=entries/...      buckets written by batch 2, sorted by hash
    <root>/pages_2/v2-3f9c01ab/kind=members/...      document-to-entry mapping for that batch

Adding a batch splits any buckets that overflow and rewrites only the affected buckets.
Each task handles one hash range and receives only that range of the directory. Batches are
committed atomically.
"""

from functools import partial, reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from ledgerlens.llm.frames import (
    repartition_by_key_range,
    filter_by_keys,
    partition_lower_bounds,
    shuffles_released,
    materialize,
    text_bytes,
)
from ledgerlens.llm.hash_chains import (
    HASH_BITS,
    TextEquality,
    collapse_copies,
    fill_buckets,
)
from ledgerlens.llm.hash_directory import Directory, prefix_range, split_buckets
from ledgerlens.llm.tasks import Columns, apply_batch_udf, map_batches
from ledgerlens.operators.relational import union_all
from ledgerlens.sources.store import StorageFormat, Store

_ENTRY_OVERHEAD_BYTES = 128
# A bucket fits at least this many entries of any size, so a single large text can't force the directory to double.
_MIN_ENTRIES = 8
# Scans push down a min/max filter on the affected hashes in each of 2 ** _SCAN_RANGE_BITS hash ranges.
_SCAN_RANGE_BITS = 6


class TextIndex:
    """An index of the distinct texts in all batches added so far. Created in a scratch directory if ``root`` is None.

    By default, texts are duplicates if they match after removing ASCII whitespace, so null, empty
    and blank texts form one group. Each group keeps the row with the most code points, breaking ties
    by smallest ``doc_id`` (nulls last) and then read order, so identical rows are also deduplicated.
    Other columns are stored unchanged, regardless of name, and an empty batch adds nothing.
    An index must always be opened with the same ``equality``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        bucket_bytes: int = 1 << 23,
        equality: TextEquality = TextEquality(),
    ):
        self._store = Store(spark, root)
        self._bucket_bytes = bucket_bytes
        self._equality = equality

    @property
    def directory(self) -> Directory:
        if not self._store.version:
            return Directory.empty(self._store.spark)
        return Directory(self._store.read("directory"), self._store.properties["depth"])

    def add(self, docs: DataFrame, name: str | None = None) -> "TextIndex":
        """Add a batch of documents with the same schema as earlier batches. Idempotent if ``name`` is given."""
        batch_names = self._store.properties.get("names", [])
        batch_id = self._store.version + 1
        if name is not None and name in batch_names:
            return self
        incoming = _to_singleton_entries(docs, batch_id)
        if (
            batch_id > 1
            and incoming.schema.simpleString()
            != self._pages(1, "entries").schema.simpleString()
        ):
            raise ValueError(
                "the documents don't have the columns of those in the index"
            )
        entries = map_batches(
            incoming,
            partial(collapse_copies, equality=self._equality),
            incoming.schema.toNullable(),
        )
        keys = materialize(self._keys_of(docs))
        affected_buckets = self.directory.slots
        if batch_id > 1:
            affected_buckets = materialize(
                self.directory.locate(keys)
                .select("bucket", "local_depth", "batch")
                .distinct()
            )
            existing = self._entries_of(affected_buckets)
            entries = union_all([entries, existing.drop("bucket")])
            keys = materialize(keys.union(existing.select(*keys.columns)).distinct())
        buckets = materialize(self._split(keys))
        directory = self.directory.replacing(affected_buckets, buckets, batch_id)

        slot_starts = directory.slots.withColumn(
            "hash", shiftleft("slot", HASH_BITS - directory.depth)
        )
        layout = StorageFormat(
            "parquet",
            {"compression": "zstd", "parquet.block.size": str(self._bucket_bytes)},
            "kind",
        )
        with shuffles_released(docs.sparkSession), self._store.commit(
            names=[*batch_names, name]
        ) as commit:
            commit.export(f"pages_{batch_id}", self._filled(buckets, entries), layout)
            commit.replace(
                "directory",
                repartition_by_key_range(slot_starts, "hash")
                .sortWithinPartitions("slot")
                .drop("hash"),
            )
            commit.properties["depth"] = directory.depth
        return self

    def add_new(self, docs: DataFrame) -> "TextIndex":
        """Add only rows whose (``doc_id``, text) pair isn't indexed yet, so a table can safely be re-ingested."""
        if not self._store.version:
            return self.add(docs)
        doc_key = struct(col("doc_id").cast("long").alias("doc_id"), _checksum())
        existing_keys = self._members.select(
            struct("doc_id", "arrival.checksum").alias("identity")
        )
        new_keys = materialize(
            docs.select(doc_key.alias("identity")).subtract(existing_keys)
        )
        return (
            self
            if new_keys.isEmpty()
            else self.add(filter_by_keys(docs, doc_key, new_keys))
        )

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated documents with all their original columns."""
        return self._entries.select("row.*")

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row added.

        The digest is computed over the normalized text.
        """
        canonical_cols = col("doc_id").alias("keep_id"), col("arrival").alias(
            "kept_arrival"
        )
        entries = self._entries.select(
            "hash", "link", *canonical_cols, "group_size", "text_sha256"
        )
        is_canonical = (col("arrival") == col("kept_arrival")).alias("kept")
        joined = self._members.hint("merge").join(entries, ["hash", "link"])
        return joined.select(
            "doc_id", "keep_id", "group_size", is_canonical, "text_sha256"
        )

    @property
    def _entries(self) -> DataFrame:
        """The current entries: the latest batch's buckets, plus earlier buckets the directory still references."""
        latest_batch_id = self._store.version
        entries = self._pages(latest_batch_id, "entries")
        if latest_batch_id == 1:
            return entries
        earlier_buckets = (
            self.directory.slots.filter(col("batch") < latest_batch_id)
            .drop("slot")
            .distinct()
        )
        return entries.unionByName(self._entries_of(materialize(earlier_buckets)))

    @property
    def _members(self) -> DataFrame:
        pages = union_all(
            self._pages(batch_id, "members")
            for batch_id in range(1, self._store.version + 1)
        )
        return pages.select("hash", "link", inline("members"))

    def _pages(self, batch_id: int, kind: str) -> DataFrame:
        return (
            self._store.read(f"pages_{batch_id}")
            .filter(col("kind") == kind)
            .drop("kind")
        )

    def _entries_of(self, buckets: DataFrame) -> DataFrame:
        """Read the entries in ``buckets``. Row groups are bucket-sized and sorted by hash, so most others are pruned."""
        (first_hash, last_hash), predicates_by_batch = prefix_range(HASH_BITS), {}
        ranges = buckets.groupBy(
            "batch", shiftright(first_hash, HASH_BITS - _SCAN_RANGE_BITS)
        )
        for batch_id, _, min_hash, max_hash in (
            ranges.agg(F.min(first_hash), F.max(last_hash))
            .filter("batch > 0")
            .collect()
        ):
            predicates_by_batch.setdefault(batch_id, []).append(
                col("hash").between(min_hash, max_hash)
            )
        scans = (
            self._pages(batch_id, "entries")
            .filter(reduce(or_, predicates))
            .withColumn("batch", lit(batch_id))
            for batch_id, predicates in (
                predicates_by_batch or {1: [lit(False)]}
            ).items()
        )
        page_key = struct("batch", "bucket")
        return filter_by_keys(
            union_all(scans), page_key, buckets.select(page_key)
        ).drop("batch")

    def _keys_of(self, docs: DataFrame) -> DataFrame:
        equality = self._equality

        def compute_hash_and_size(texts: pa.Array) -> Columns:
            keys = equality.keys(texts)
            return list(map(equality.hash, keys)), list(map(len, keys))

        hash_and_size = apply_batch_udf(
            compute_hash_and_size, "hash long, size long", text_bytes()
        )
        return docs.select(inline(array(hash_and_size))).distinct()

    def _split(self, keys: DataFrame) -> DataFrame:
        """Split overflowing buckets, using hash prefixes long enough to split an average bucket three more times."""
        load = least(
            col("size") + _ENTRY_OVERHEAD_BYTES, lit(self._bucket_bytes // _MIN_ENTRIES)
        )
        num_full_buckets = (keys.agg(F.sum(load)).first()[0] or 0) // self._bucket_bytes
        prefix_bits = min(
            max(self.directory.depth, num_full_buckets.bit_length()) + 3, HASH_BITS - 1
        )
        return split_buckets(
            self.directory.locate(keys.withColumn("load", load)),
            self._bucket_bytes,
            prefix_bits,
        )

    def _filled(self, buckets: DataFrame, entries: DataFrame) -> DataFrame:
        """Assign entries to buckets. Within each sorted partition, a marker row signals the start of each bucket."""
        bucket_starts = explode(
            partition_lower_bounds(self._store.spark, *prefix_range(HASH_BITS))
        ).alias("hash")
        partitioned = repartition_by_key_range(
            union_all([entries, buckets.select("bucket", bucket_starts)]), "hash"
        )
        sorted_rows = partitioned.sortWithinPartitions(
            "hash", asc_nulls_last("bucket"), asc_nulls_last("link")
        )
        pages = map_batches(
            sorted_rows, partial(fill_buckets, equality=self._equality), entries.schema
        )
        return pages.withColumn(
            "kind", when(col("members").isNull(), "entries").otherwise("members")
        )


def _to_singleton_entries(docs: DataFrame, batch_id: int) -> DataFrame:
    """Convert each document to an index entry of group size 1. Downstream tasks populate the null placeholders."""
    arrival = struct(
        lit(batch_id).alias("batch"),
        monotonically_increasing_id().alias("serial"),
        _checksum(),
    )
    placeholder_types = {
        "hash": "long",
        "bucket": "long",
        "link": "int",
        "size": "long",
        "text_sha256": "string",
        "members": "array<struct<doc_id long, arrival struct<batch int, serial long, checksum long>>>",
    }
    return docs.select(
        *(
            lit(None).cast(data_type).alias(name)
            for name, data_type in placeholder_types.items()
        ),
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(length("text"), lit(0)).alias("length"),
        arrival.alias("arrival"),
        lit(1).cast("long").alias("group_size"),
        struct("*").alias("row"),
    )


def _checksum() -> Column:
    return xxhash64(text_bytes()).alias("checksum")
