"""Near-duplicate detection with SimHash (Charikar, 2002).

Documents share an edge if their fingerprints are within a small Hamming distance, and groups are the
connected components. The search runs on distinct fingerprints, so exact duplicates add no cost. It is exact:
candidates come from the cells that ``pigeonhole`` plans, and each is verified. Skewed cells are split into
tiles, and each task emits only enough edges to preserve connectivity, never all pairs.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ledgerlens.llm import pigeonhole
from ledgerlens.llm.arrays import bounded_slices, sizes_to_offsets, ranges
from ledgerlens.llm.components import Edges, contract_to_stars, connected_components
from ledgerlens.llm.frames import (
    broadcast_if_small,
    filter_by_keys,
    row_digest,
    materialize,
    text_bytes,
    unique_column_name,
)
from ledgerlens.llm.pigeonhole import FINGERPRINT_BITS, SearchPlan, bit_matrix
from ledgerlens.llm.tasks import apply_row_udf, map_batches, aggregate_counts
from ledgerlens.operators.relational import skew_safe_join
from ledgerlens.session import task_count

SHINGLE_SEED = 42
# A cell is verified in tiles of about this many indexed fingerprints by this many probe fingerprints.
TILE_SIZE = 1024

_PAIRS_PER_BATCH = 1 << 19
_SHINGLES_PER_BATCH = 1 << 15


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A to Z are lowercased, and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half the shingles, counting duplicates. A text with fewer than ``shingle_words``
    words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += bit_matrix(hashes[start : start + _SHINGLES_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's smallest ``doc_id``) for every row.

    Null, empty and blank texts have fingerprint 0, which is matched like any other. Duplicate rows
    are preserved, and sharing an id alone doesn't put rows in the same group. A group with only null
    ids has a null ``component_id``. Other columns are ignored, and empty input gives empty output.
    """
    fingerprints_df = materialize(
        docs.select("doc_id", _fingerprint_column(shingle_words))
    )
    min_ids_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id")
    )
    components_df = _with_components(materialize(min_ids_df), max_distance)
    labelled_df = skew_safe_join(
        components_df,
        components_df.groupBy("component").agg(F.min("doc_id").alias("component_id")),
        "component",
    )
    return fingerprints_df.join(labelled_df.drop("doc_id"), "fingerprint").select(
        *fingerprints_df.columns, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group, choosing the smallest ``doc_id`` (nulls last), then the smallest row digest.

    Groups match ``near_duplicate_groups``. Identical rows are deduplicated too, and all columns are unchanged.
    As long as the keys of the dropped rows can be broadcast, only the texts of identical rows are shuffled.
    """
    fingerprints_df = materialize(
        docs.select(
            "doc_id", row_digest().alias("row_key"), _fingerprint_column(shingle_words)
        )
    )
    counts_df = materialize(fingerprints_df.groupBy(*fingerprints_df.columns).count())
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "row_key")
    components_df = _with_components(
        materialize(
            counts_df.groupBy("fingerprint").agg(F.min(sort_key).alias("rank"))
        ),
        max_distance,
    )
    canonical_df = components_df.groupBy("component").agg(
        F.min("rank")["row_key"].alias("row_key")
    )
    flagged_df = counts_df.join(canonical_df, "row_key", "left").withColumn(
        "stays", col("component").isNotNull()
    )
    duplicates_df = materialize(
        flagged_df.filter(~col("stays") | (col("count") > 1)).select("row_key", "stays")
    )
    unique_df = filter_by_keys(
        docs, row_digest(), duplicates_df.select("row_key"), "left_anti"
    )
    if duplicates_df.filter("stays").isEmpty():
        return unique_df
    key_col = unique_column_name(docs, "_row_key")
    repeated_keys_df = duplicates_df.filter("stays").select("row_key")
    deduplicated_df = (
        filter_by_keys(docs, row_digest(), repeated_keys_df)
        .withColumn(key_col, row_digest())
        .dropDuplicates([key_col])
    )
    return unique_df.union(deduplicated_df.drop(key_col))


def find_hamming_edges(
    fingerprints_df: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all pairs within ``max_distance``."""
    plan = plan_search(fingerprints_df, max_distance)
    num_tasks = task_count(fingerprints_df.sparkSession)
    index_df = _cells(fingerprints_df, plan.filings)
    num_tiles = ceil(count("*") / tile_size).alias("tiles")
    cells_df = materialize(
        index_df.groupBy("cell").agg(F.min("fingerprint").alias("smallest"), num_tiles)
    )
    # The optimizer underestimates the probes as one row per fingerprint, and might broadcast them without a hint.
    hits_df = _cells(
        fingerprints_df.repartition(num_tasks, "fingerprint"), plan.probes
    ).join(cells_df.hint("merge"), "cell")
    # Every pair can be found from either side, so each fingerprint only needs to probe for smaller neighbours.
    probes_df = materialize(
        hits_df.filter(col("smallest") < col("fingerprint")).select(
            "cell", "fingerprint"
        )
    )
    index_tiles_df = _group_into_tiles(
        index_df, cells_df.select("cell", "tiles"), "filed"
    )
    probe_tiles_df = _group_into_tiles(
        probes_df, probes_df.groupBy("cell").agg(num_tiles), "probing"
    )
    tile_pairs_df = skew_safe_join(
        probe_tiles_df.hint("rebalance").hint("merge"), index_tiles_df, "cell", "inner"
    )
    repartitioned_df = tile_pairs_df.repartition(
        num_tasks, "cell", "filed_tile", "probing_tile"
    )
    verify = partial(_verify_pairs, max_distance=max_distance)
    star_edges_df = map_batches(
        repartitioned_df,
        lambda batches: contract_to_stars(verify(batches)),
        "node long, centre long",
    )
    # A retried task may emit different star edges, so materialize them before a shuffle can mix attempts.
    return materialize(star_edges_df.filter(col("node") != col("centre"))).distinct()


def plan_search(fingerprints_df: DataFrame, max_distance: int) -> SearchPlan:
    """Build a search plan from fixed-size statistics aggregated over all distinct fingerprints."""

    def count_bit_pairs(batch: pa.RecordBatch) -> np.ndarray:
        bits = bit_matrix(batch[0].to_numpy()).astype(np.float64)
        return (bits.T @ bits).astype(np.int64).ravel()

    def count_block_values(batch: pa.RecordBatch) -> np.ndarray:
        return pigeonhole.block_histograms(batch[0].to_numpy(), partitions).ravel()

    total = fingerprints_df.count()
    cooccurrence = aggregate_counts(
        fingerprints_df, count_bit_pairs, FINGERPRINT_BITS * FINGERPRINT_BITS
    ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
    num_partitions = pigeonhole.choose_partition_count(total, max_distance)
    partitions = pigeonhole.group_correlated_bits(cooccurrence, total, num_partitions)
    empty_histograms = pigeonhole.block_histograms(np.zeros(0, np.int64), partitions)
    histograms = aggregate_counts(
        fingerprints_df, count_block_values, empty_histograms.size
    ).reshape(empty_histograms.shape)
    return SearchPlan.of(partitions, max_distance, histograms)


def _fingerprint_column(shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    result = apply_row_udf(
        lambda text: (compute_simhash(text, shingle_words),), "value long", text_bytes()
    )
    return result["value"].alias("fingerprint")


def _with_components(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    components_df = connected_components(
        find_hamming_edges(distinct_df.select("fingerprint"), max_distance)
    )
    joined_df = distinct_df.join(
        components_df.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    return joined_df.withColumn("component", coalesce("component", "fingerprint"))


def _cells(
    fingerprints_df: DataFrame, assign_cells: Callable[[np.ndarray], Iterator[Edges]]
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Edges]:
        return (
            chunk for batch in batches for chunk in assign_cells(batch[0].to_numpy())
        )

    return map_batches(fingerprints_df, process_batches, "cell long, fingerprint long")


def _group_into_tiles(
    df: DataFrame, tile_counts_df: DataFrame, output_col: str
) -> DataFrame:
    """Hash each cell's fingerprints into the number of tiles given by ``tile_counts_df``, one array per tile."""
    skewed_cells_df = broadcast_if_small(
        materialize(tile_counts_df.filter(col("tiles") > 1))
    )
    tile_id = pmod(xxhash64("fingerprint"), coalesce("tiles", lit(1))).alias(
        f"{output_col}_tile"
    )
    return (
        df.join(skewed_cells_df, "cell", "left")
        .groupBy("cell", tile_id)
        .agg(collect_list("fingerprint").alias(output_col))
    )


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Edges]:
    for batch in batches:
        indexed = batch["filed"].flatten().to_numpy()
        probes = batch["probing"].flatten().to_numpy()
        tile_sizes = batch["filed"].value_lengths().to_numpy()
        probe_counts = batch["probing"].value_lengths().to_numpy()
        starts = np.repeat(sizes_to_offsets(tile_sizes)[:-1], probe_counts)
        candidate_counts = np.repeat(tile_sizes, probe_counts)
        for chunk in bounded_slices(candidate_counts, _PAIRS_PER_BATCH):
            left = np.repeat(probes[chunk], candidate_counts[chunk])
            right = indexed[ranges(starts[chunk], candidate_counts[chunk])]
            is_edge = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            ) & (right < left)
            yield left[is_edge], right[is_edge]
