"""Exact substring deduplication using suffix arrays.

A *window* is a fixed-length byte substring of one text. Comparing all pairs of shards would be
quadratic, so the data is partitioned to co-locate identical windows:

1. A window's *anchor* (minimizer) is the minimum hash of its substrings of a shorter, fixed length.
   Identical windows share an anchor, so a window whose anchor occurs once in the corpus is unique.
2. Each repeated anchor is assigned a partition key, ``home``: one of the text blocks that contain it.
   Consecutive windows with the same key are shuffled together as one *passage*.
3. Passages are packed into shards by ``home``. Each shard's suffix array and longest common prefix
   (LCP) array identify the duplicate windows within it.
4. A skewed key that exceeds the shard size is salted across multiple shards. Their suffix arrays are
   reduced to distinct windows and merged by binary search, in buckets of bounded size.

Hashes are used only for partitioning. Window equality is always checked by comparing bytes.

Passage length can also be measured in words, by running the same search on a short hash of each word.
Texts without duplicates are never shuffled, provided the keys of the remaining texts fit in a broadcast.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    floor,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    nvl2,
    pmod,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerlens.llm.arrays import flatten_bytes, is_run_start
from ledgerlens.llm.frames import (
    broadcast_if_small,
    digest,
    is_small,
    join_lookup,
    materialize,
    text_bytes,
    with_struct_fields,
)
from ledgerlens.llm.shard_search import (
    FINDINGS_SCHEMA,
    Passage,
    merge_shards,
    search_shards,
)
from ledgerlens.llm.suffix_arrays import MAX_SYMBOLS, RollingHash, sliding_minimum
from ledgerlens.llm.tasks import Columns, apply_row_udf, map_batches, slices_by_bytes
from ledgerlens.session import task_count

# Size of the text block that a ``home`` key identifies. A passage has at most twice this many windows.
BLOCK_BYTES = 4096
# Size of a word hash. Only the first byte has its high bit set, so matches are always word-aligned.
WORD_CODE_BYTES = 3

_BLOCK_NUMBER_BITS = 20
_MIN_BUCKETS = 64
_WINDOWS_PER_CHUNK = 1 << 16


def remove_repeated_passages(
    docs: DataFrame, window: int = 400, shard_bytes: int = 1 << 17
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once in the corpus.

    Adds ``removed_spans``, the sorted, maximal byte ranges ``[start, end)`` that were removed, and
    ``kept_bytes``, the remaining UTF-8 text. The latter is binary because a range may split a character.

    All occurrences are removed, including the first. They may overlap or be in the same text, but never
    cross text boundaries. Duplicates are detected in the input only; the output is not rescanned.
    Texts shorter than the window are unchanged, while duplicate rows of longer texts are emptied.
    Null text is treated as empty, and ``doc_id`` is ignored. Existing columns with the output names are
    overwritten, all other columns pass through, and empty input produces empty output.
    """
    ranges_df = materialize(
        _find_ranges_per_text(docs, col, window, max(1, window // 3), shard_bytes)
    )
    spans_df = broadcast_if_small(ranges_df, "ranges").withColumnRenamed(
        "ranges", "removed_spans"
    )
    schema = "removed_spans array<struct<start long, end long>>, kept_bytes binary"
    affected_text = when(col("removed_spans").isNotNull(), text_bytes())
    removal_result = apply_row_udf(
        _remove_ranges, schema, affected_text, col("removed_spans")
    )
    deduped_df = with_struct_fields(
        join_lookup(docs, digest(text_bytes()), spans_df), removal_result
    )
    return deduped_df.withColumn("kept_bytes", coalesce("kept_bytes", text_bytes()))


def count_repeated_words(
    docs: DataFrame, window_words: int = 51, shard_bytes: int = 1 << 16
) -> DataFrame:
    """Count the words in each text that belong to a repeated sequence of ``window_words`` words.

    Returns ``text_key`` (the text's ``digest``) and ``n_repeated_words``, only for texts that have such words.
    This catches passages that are shorter than a byte window or that differ in line wrapping.
    Words are split on ASCII whitespace; otherwise the rules of ``remove_repeated_passages`` apply.
    The hash collision probability for two distinct words is one in two million.
    """
    window = window_words * WORD_CODE_BYTES

    def encode_words(column_name: str) -> Column:
        return apply_row_udf(
            lambda text: (_hash_words(text),), "codes binary", col(column_name)
        )["codes"]

    def count_covered_words(sorted_ranges: list[list[int]]) -> tuple[int]:
        word_ranges = [
            (-(-start // WORD_CODE_BYTES), end // WORD_CODE_BYTES)
            for start, end in sorted_ranges
        ]
        return (sum(end - start for start, end in _merged(word_ranges)),)

    ranges_df = _find_ranges_per_text(
        docs, encode_words, window, window * 2 // 3, shard_bytes
    )
    count_struct = apply_row_udf(
        count_covered_words, "n_repeated_words long", col("ranges")
    )
    return materialize(ranges_df.select("text_key", inline(array(count_struct))))


def _find_ranges_per_text(
    docs: DataFrame,
    encode: Callable[[str], Column],
    window: int,
    choices: int,
    shard_bytes: int,
) -> DataFrame:
    """Return the sorted duplicate byte ``ranges`` of each text after applying ``encode``.

    ``choices`` is the number of candidate anchor positions per window.
    """
    if (
        window < 1
        or shard_bytes < 2
        or 2 * max(shard_bytes, window + 2 * BLOCK_BYTES) > MAX_SYMBOLS
    ):
        raise ValueError(
            f"the window and the shard size must be positive and well below {MAX_SYMBOLS // 2} bytes"
        )
    texts_df = docs.select(
        digest(text_bytes()).alias("text_key"), text_bytes().alias("data")
    )
    candidates_df = _route_repeated_runs(
        texts_df.withColumn("data", encode("data")), window, choices
    )
    if is_small(candidates_df):
        affected_keys_df = broadcast(
            candidates_df.select(xxhash64("text_key").alias("affected"))
        )
        texts_df = texts_df.join(
            affected_keys_df, xxhash64("text_key") == col("affected"), "left_semi"
        )
    capped_df = map_batches(
        texts_df.withColumn("data", encode("data")),
        _limit_duplicates_per_batch,
        texts_df.schema.toNullable(),
    )
    schema = "home long, text_key binary, start long, data binary"
    passages_df = map_batches(
        capped_df.hint("merge").join(candidates_df, "text_key"),
        partial(_extract_passages, window=window),
        schema,
    )
    ranges_df = _find_repeated_ranges(
        materialize(passages_df.withColumn("serial", monotonically_increasing_id())),
        window,
        shard_bytes,
    )
    return ranges_df.groupBy("text_key").agg(
        sort_array(collect_set(array("start", "end"))).alias("ranges")
    )


def _route_repeated_runs(texts_df: DataFrame, window: int, choices: int) -> DataFrame:
    """Return each text's ``runs`` of windows with a repeated anchor and their ``home`` keys, omitting texts with none."""
    schema = "anchor long, text_key binary, start int, stop int, occurrences byte"
    runs_df = materialize(
        map_batches(
            texts_df, partial(_find_anchor_runs, window=window, choices=choices), schema
        )
    )
    block_id = shiftleft(xxhash64("text_key"), _BLOCK_NUMBER_BITS).bitwiseOR(
        floor(col("start") / BLOCK_BYTES)
    )
    anchors_df = runs_df.groupBy("anchor").agg(
        F.sum("occurrences").alias("total"), F.min(block_id).alias("home")
    )
    repeated_anchors_df = materialize(anchors_df.filter(col("total") > 1).drop("total"))
    runs_by_text = runs_df.join(repeated_anchors_df, "anchor").groupBy("text_key")
    return materialize(
        runs_by_text.agg(
            sort_array(collect_set(struct("start", "stop", "home"))).alias("runs")
        )
    )


def _find_repeated_ranges(
    passages_df: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    num_partitions = task_count(passages_df.sparkSession)
    shard_counts_df = passages_df.groupBy("home").agg(
        ceil(F.sum(length("data")) / shard_bytes).alias("shards")
    )
    skewed_keys_df = broadcast_if_small(
        materialize(shard_counts_df.filter(col("shards") > 1))
    )
    # A total ordering makes shard packing deterministic, so outputs from different task attempts can be mixed safely.
    partitioned_df = (
        passages_df.join(skewed_keys_df, "home", "left")
        .withColumn(
            "buckets",
            nvl2("shards", greatest(col("shards") * 2, lit(_MIN_BUCKETS)), lit(0)),
        )
        .repartition(num_partitions, "home", pmod(xxhash64("serial"), "shards"))
        .select(*Passage._fields)
        .sortWithinPartitions("buckets", "home", "text_key", "start")
    )
    shard_results_df = map_batches(
        partitioned_df,
        partial(search_shards, window=window, shard_bytes=shard_bytes),
        FINDINGS_SCHEMA,
    )
    bucketed_df = shard_results_df.repartition(
        num_partitions, "home", "bucket", "text_key", "start"
    ).sortWithinPartitions("home", "bucket")
    return map_batches(
        bucketed_df, partial(merge_shards, window=window), FINDINGS_SCHEMA
    )


def _find_anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int, choices: int
) -> Iterator[Columns]:
    """Yield the runs of consecutive windows in each text that share an anchor.

    A run counts as two occurrences if its anchor repeats within it, as in periodic text.
    """
    rolling_hash = RollingHash(_WINDOWS_PER_CHUNK + window)
    for batch in batches:
        data, offsets = flatten_bytes(batch["data"])
        boundaries = np.concatenate([offsets, offsets - window + 1])
        for chunk_start in range(0, len(data) - window + 1, _WINDOWS_PER_CHUNK):
            hashes = rolling_hash(
                data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window - 1],
                window - choices + 1,
            )
            anchors = sliding_minimum(hashes, choices)
            is_first = is_run_start(anchors)
            is_first[
                boundaries[
                    (boundaries >= chunk_start)
                    & (boundaries < chunk_start + len(anchors))
                ]
                - chunk_start
            ] = True
            run_offsets = np.flatnonzero(is_first)
            has_repeat = np.logical_or.reduceat(
                (hashes[choices - 1 :] == anchors) & ~is_first, run_offsets
            )
            row_indices = (
                np.searchsorted(offsets, chunk_start + run_offsets, "right") - 1
            )
            starts = chunk_start + run_offsets - offsets[row_indices]
            stops = starts + np.diff(run_offsets, append=len(anchors))
            valid_runs = np.flatnonzero(
                chunk_start + run_offsets + window <= offsets[row_indices + 1]
            )
            keys = batch["text_key"].take(row_indices[valid_runs])
            yield anchors[run_offsets[valid_runs]], keys, starts[valid_runs], stops[
                valid_runs
            ], 1 + has_repeat[valid_runs]


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    """Merge each text's adjacent runs that share a ``home`` key and extract their bytes."""
    for chunk in (
        batch[rows]
        for batch in map(_limit_duplicates, batches)
        for rows in slices_by_bytes(batch["data"])
    ):
        text_keys = chunk["text_key"].to_pylist()
        texts = chunk["data"].to_pylist()
        row_indices = np.repeat(np.arange(len(chunk)), chunk["runs"].value_lengths())
        starts, stops, partition_keys = (
            field.to_numpy() for field in chunk["runs"].flatten().flatten()
        )
        is_passage_start = (
            is_run_start(row_indices)
            | is_run_start(partition_keys)
            | (starts != np.roll(stops, 1))
        )
        passages = []
        for first_run, end_run in pairwise(
            [*np.flatnonzero(is_passage_start), len(is_passage_start)]
        ):
            row_index = row_indices[first_run]
            stop = stops[end_run - 1]
            for start in range(starts[first_run], stop, 2 * BLOCK_BYTES):
                end = min(stop, start + 2 * BLOCK_BYTES) + window - 1
                passages.append(
                    (
                        partition_keys[first_run],
                        text_keys[row_index],
                        start,
                        texts[row_index][start:end],
                    )
                )
        yield list(zip(*passages))


def _limit_duplicates_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    return (_limit_duplicates(batch).columns for batch in batches)


def _limit_duplicates(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep at most two rows per ``text_key``.

    Ranges are computed per text and apply to all its copies, so two copies are enough to detect every duplicate.
    """
    key_counts, keep_mask = Counter(), []
    for key in batch["text_key"].to_pylist():
        key_counts[key] += 1
        keep_mask.append(key_counts[key] <= 2)
    return batch.filter(keep_mask)


def _hash_words(text: bytes) -> bytes:
    checksums = np.fromiter(map(crc32, text.split()), "<u4") & 0x7F7F7F7F | 0x80
    return checksums.view(np.uint8).reshape(-1, 4)[:, :WORD_CODE_BYTES].tobytes()


def _merged(sorted_ranges: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    spans = []
    for start, end in sorted_ranges:
        if spans and start <= spans[-1][1]:
            start = spans[-1][0]
            end = max(end, spans.pop()[1])
        spans.append((start, end))
    return spans


def _remove_ranges(
    data: bytes | None, sorted_ranges: list[list[int]] | None
) -> tuple[list[tuple[int, int]], bytes | None]:
    if data is None:
        return [], None
    spans = _merged(sorted_ranges)
    gaps = pairwise([(None, 0), *spans, (len(data), None)])
    return spans, b"".join(data[start:end] for (_, start), (end, _) in gaps)
