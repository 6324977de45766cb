"""Read and write a tokenized corpus as Huffman-coded files.

The token ids of all documents form one stream, ordered by ``doc_id``. It is stored in three tables,
which are committed together. Parquet is used only as a container, so that Spark's readers and writers
can access any file system and recover from task failures.

``code``
    A single row with the Huffman code length of every token id, one byte each.
``segments``
    One row per group of consecutive whole documents: their ids and lengths, the encoded bits as ``payload``,
    and the bit offset of every block as ``checkpoints``. Each block can be decoded independently.
``shards``
    The stream offset and token count of each output partition.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from ledgerlens.llm.arrays import (
    binary_array,
    bounded_slices,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
)
from ledgerlens.llm.frames import (
    broadcast_if_small,
    shuffles_released,
    materialize,
    sanitized_text,
)
from ledgerlens.llm.huffman import HuffmanCode, compute_code_lengths
from ledgerlens.llm.pre_tokens import CachedEncoder
from ledgerlens.llm.tasks import (
    Columns,
    WorkerSingleton,
    apply_batch_udf,
    map_batches,
    slices_by_bytes,
    aggregate_counts,
)
from ledgerlens.operators.timelines import Timelines, prefix_sum
from ledgerlens.session import task_count
from ledgerlens.sources.store import StorageFormat, Store

SEGMENT_TOKENS = 1 << 16
# Two cache generations of this size use about 200 MB per worker.
PRE_TOKEN_CACHE_SIZE = 680_000

_SEGMENT_SCHEMA = "first_in_shard long, n_tokens long, doc_ids array<long>, lengths array<long>, checkpoints array<long>"
# Huffman-coded data doesn't compress further. Rows are large, so small row groups keep read batches small.
_SEGMENT_LAYOUT = StorageFormat(
    options={"compression": "none", "parquet.block.size": str(1 << 24)}
)


def write_token_files(
    docs: DataFrame,
    tokenizer: bytes,
    eos_id: int,
    root: str | None = None,
    max_code_length: int = 20,
    block_size: int = 512,
) -> "TokenFiles":
    """Tokenize each text, append ``eos_id`` and write the stream. ``tokenizer`` is the content of a ``tokenizers`` file.

    A null or empty text produces only ``eos_id``. Rows with a null ``doc_id`` sort last. Rows that share
    a ``doc_id``, including duplicates, are adjacent and ordered deterministically by their tokens. Other columns aren't
    stored, and empty input produces an empty stream. If ``root`` is omitted, a new scratch directory is used.
    """
    if eos_id < 0 or block_size < 1:
        raise ValueError(
            "the end id must not be negative, and a block must hold at least one id"
        )
    spark = docs.sparkSession
    vocabulary_size = max(CachedEncoder(tokenizer).vocabulary_size, eos_id + 1)
    id_type = np.min_scalar_type(vocabulary_size - 1)
    encoder = WorkerSingleton(
        spark, partial(CachedEncoder, tokenizer, PRE_TOKEN_CACHE_SIZE)
    )

    def tokenize(texts: pa.Array) -> Columns:
        ids, offsets = encoder.get().encode_texts(texts)
        return [
            binary_array(
                np.insert(ids.astype(id_type), offsets[1:], eos_id),
                offsets + np.arange(len(offsets)),
            )
        ]

    def count_ids(batch: pa.RecordBatch) -> np.ndarray:
        id_chunks = (
            flatten_bytes(batch["ids"][rows])[0].view(id_type)
            for rows in slices_by_bytes(batch["ids"])
        )
        return sum(np.bincount(ids, minlength=vocabulary_size) for ids in id_chunks)

    tokens_df = docs.select(
        col("doc_id").cast("long"),
        apply_batch_udf(tokenize, "ids binary", sanitized_text())["ids"],
    )
    tokens_df = materialize(
        tokens_df.toDF("doc_id", "ids").withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    code = HuffmanCode(
        compute_code_lengths(
            aggregate_counts(tokens_df.select("ids"), count_ids, vocabulary_size),
            max_code_length,
        )
    )

    sort_keys = asc_nulls_last("doc_id"), "checksum", "serial"
    partitioned_df = tokens_df.withColumn(
        "checksum", xxhash64("ids")
    ).repartitionByRange(task_count(spark), *sort_keys)
    pack = partial(_pack_segments, code=code, id_type=id_type, block_size=block_size)
    segments_df = map_batches(
        partitioned_df.sortWithinPartitions(*sort_keys),
        pack,
        f"{_SEGMENT_SCHEMA}, payload binary",
    )

    store = Store(spark, root)
    with shuffles_released(spark), store.commit(
        block_size=block_size, end_id=eos_id
    ) as commit:
        commit.replace(
            "code",
            spark.range(1, numPartitions=1).select(
                lit(code.lengths.tobytes()).alias("lengths")
            ),
        )
        written_df = commit.replace(
            "segments",
            segments_df.withColumn("shard", spark_partition_id()),
            _SEGMENT_LAYOUT,
        )
        shard_sizes_df = materialize(
            written_df.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
        )
        shard_offsets = Timelines.of(shard_sizes_df, [], ["shard"]).look_back(
            shard_start=prefix_sum(col("n_tokens"))
        )
        commit.replace(
            "shards", shard_offsets.rows.withColumnRenamed("n_tokens", "shard_tokens")
        )
    return TokenFiles(spark, store.root)


class TokenFiles:
    """Reader for the output of ``write_token_files`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._store = Store(spark, root)
        self._code = HuffmanCode(
            np.frombuffer(self._store.read("code").first().lengths, np.uint8)
        )
        self._block_size = self._store.properties["block_size"]

    def segments(self) -> DataFrame:
        """Return the stored segments, each with its ``start`` offset in the stream."""
        joined_df = self._store.read("segments").join(
            broadcast_if_small(self._store.read("shards")), "shard"
        )
        return joined_df.withColumn("start", col("shard_start") + col("first_in_shard"))

    def documents(self, packed: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``, including the EOS token.

        ``ids`` is an array, or a binary of little-endian unsigned 32-bit integers if ``packed`` is true.
        """
        unpack = partial(
            _unpack_documents,
            code=self._code,
            block_size=self._block_size,
            packed=packed,
        )
        schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
        return map_batches(self.segments(), unpack, schema)

    def stretch(self, start: int, stop: int) -> DataFrame:
        """Return the token range ``[start, stop)`` as rows of ``start`` and ``ids``, decoding only overlapping blocks."""

        def overlaps(start_col: str, size_col: str) -> Column:
            return greatest(start_col, lit(start)) < least(
                col(start_col) + col(size_col), lit(stop)
            )

        shards_df = self._store.read("shards").filter(
            overlaps("shard_start", "shard_tokens")
        )
        shard_filter = col("shard").between(
            *shards_df.agg(F.min("shard"), F.max("shard")).first()
        )
        segments_df = self.segments().filter(
            shard_filter & overlaps("start", "n_tokens")
        )
        unpack = partial(
            _unpack_token_range,
            code=self._code,
            block_size=self._block_size,
            start=start,
            stop=stop,
        )
        return map_batches(segments_df, unpack, "start long, ids array<int>")


def _pack_segments(
    batches: Iterator[pa.RecordBatch],
    code: HuffmanCode,
    id_type: np.dtype,
    block_size: int,
) -> Iterator[Columns]:
    token_offset = 0
    for batch in batches:
        data, offsets = flatten_bytes(batch["ids"])
        lengths = np.diff(offsets) // id_type.itemsize
        for rows in bounded_slices(lengths, SEGMENT_TOKENS):
            ids = data[offsets[rows.start] : offsets[rows.stop]].view(id_type)
            payload, checkpoints = code.encode(ids, block_size)
            list_fields = batch["doc_id"][rows], lengths[rows], checkpoints
            yield [token_offset], [len(ids)], *(
                list_array(values, [0, len(values)]) for values in list_fields
            ), [payload]
            token_offset += len(ids)


def _unpack_documents(
    batches: Iterator[pa.RecordBatch], code: HuffmanCode, block_size: int, packed: bool
) -> Iterator[Columns]:
    for chunk in (
        batch[rows] for batch in batches for rows in slices_by_bytes(batch["payload"])
    ):
        payloads, offsets = flatten_bytes(chunk["payload"])
        block_counts = chunk["checkpoints"].value_lengths().to_numpy()
        checkpoints = chunk["checkpoints"].flatten().to_numpy() + np.repeat(
            8 * offsets[:-1], block_counts
        )
        decoded = np.split(
            code.decode(payloads, checkpoints, block_size), np.cumsum(block_counts)[:-1]
        )
        for ids, doc_ids, lengths, start in zip(
            decoded, chunk["doc_ids"], chunk["lengths"], chunk["start"].to_pylist()
        ):
            doc_offsets = sizes_to_offsets(lengths.values.to_numpy())
            ids = ids.ravel()[: doc_offsets[-1]].astype("<i4")
            doc_tokens = (
                binary_array(ids, doc_offsets)
                if packed
                else list_array(ids, doc_offsets)
            )
            yield doc_ids.values, start + doc_offsets[:-1], lengths.values, doc_tokens


def _unpack_token_range(
    batches: Iterator[pa.RecordBatch],
    code: HuffmanCode,
    block_size: int,
    start: int,
    stop: int,
) -> Iterator[Columns]:
    for segment in (row for batch in batches for row in batch.to_pylist()):
        local_start = max(0, start - segment["start"])
        local_stop = min(segment["n_tokens"], stop - segment["start"])
        checkpoints = np.array(
            segment["checkpoints"][
                local_start // block_size : -(-local_stop // block_size)
            ]
        )
        ids = code.decode(
            np.frombuffer(segment["payload"], np.uint8), checkpoints, block_size
        ).ravel()
        yield [segment["start"] + local_start], [
            ids[local_start % block_size :][: local_stop - local_start].astype(np.int32)
        ]
