"""Exact Jaccard similarity self-join on the word shingle sets of documents.

Sets are partitioned into *tiles* of bounded size, each within one set-size band. ``set_tiles`` compares
a tile with the sets that probe it, using a bitmap filter followed by sorted array intersection. Probing every
tile of a compatible band with every set would be quadratic. Three exact pruning rules prevent that:

1. A set's *slack* is the maximum number of its shingles that a similar set can lack. A set with more
   corpus-unique shingles than its slack cannot match anything. Counting a fixed range of the hashes is
   enough to prune most documents this way.
2. Prefix filtering (Chaudhuri et al., 2006): the ``slack + 1`` rarest shingles of two similar sets, their
   *prefixes*, overlap. A set only probes tiles that share a prefix shingle, which is rarely boilerplate.
3. For grouping, a set first probes one such tile per band, from the most heavily loaded bucket. This links
   most near-duplicates at linear cost, and the remaining probes are only needed between different groups.

Shingles are represented by 64-bit hashes. The collision probability within a document pair is below 10 ** -9
even for texts of 50,000 words.
"""

from collections.abc import Callable
from functools import cached_property, partial
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ledgerlens.functions.numbers import floor_divide
from ledgerlens.llm import set_tiles
from ledgerlens.llm.arrays import is_run_start
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.frames import (
    broadcast_if_small,
    row_digest,
    materialize,
    text_bytes,
)
from ledgerlens.llm.tasks import apply_row_udf, map_batches
from ledgerlens.operators.relational import skew_safe_join
from ledgerlens.session import task_count

# Target number of shingles per tile, and per partition of the sets that probe it.
TILE_SHINGLES = 1 << 15
# Maximum ratio of the largest to the smallest set size within a band.
BAND_RATIO = 1.25

# Smaller sets count as this many shingles, which bounds the number of sets in a tile.
_MIN_LOAD = 128
_PROBE_COLUMNS = ["set_id", "size", "tile"]


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted hashes of a text's distinct shingles.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text with too few words
    yields one shingle, and a text without words yields none.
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
    hashes = np.sort(
        np.fromiter(map(xxh3_64_intdigest, shingles), np.uint64).view(np.int64)
    )
    return hashes[is_run_start(hashes)]


class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Documents with identical sets form an equivalence *class*, which is compared once and identified by its
    smallest ``doc_id``. Null, empty and blank texts have no shingles and match nothing, not even each other.
    Duplicate rows are preserved, and sharing an id does not make rows match. A class or group has a null
    id only if all its ids are null. Other columns are ignored, and empty input yields empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        percent: int = 80,
        tile_shingles: int = TILE_SHINGLES,
    ):
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and the percent lies between 1 and 100"
            )
        self._percent = percent
        self._tile_shingles = tile_shingles
        self._slack = floor_divide(col("size") * (100 - percent), 100)
        texts = docs.select(
            "doc_id", row_digest().alias("row_key"), text_bytes().alias("text")
        )
        self._rows = materialize(_summarize_shingle_sets(texts, shingle_words, percent))
        self._classes = materialize(self._linkable_classes())
        self._sets = materialize(
            _compute_class_shingle_sets(self._classes, texts, shingle_words)
        )
        self._filed = materialize(self._filed_in_tiles(materialize(self._prefixes())))

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component."""
        initial_probes = materialize(self._first_visits())
        labels = self._merged(self._own_labels(), initial_probes)
        remaining_probes = materialize(
            self._visits_between(labels).join(
                initial_probes, initial_probes.columns, "left_anti"
            )
        )
        grouped = self._classes.join(self._merged(labels, remaining_probes), "set_id")
        component_ids = grouped.groupBy("label").agg(
            F.min("class_id").alias("component_id")
        )
        return self._per_row(
            skew_safe_join(grouped, component_ids, "label"), "component_id"
        )

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``class_id``."""
        return self._per_row(self._classes, "class_id")

    def pairs(self) -> DataFrame:
        """Return each matching pair of classes once, as ``left_id``, ``right_id``, ``intersection`` and ``union``.

        Unlike with ``groups``, the output can be quadratic in the size of a group.
        """
        schema = "one long, other long, intersection long, union long"
        edges = self._compared(
            self._own_labels(), self._all_visits, set_tiles.similar_pairs, schema
        )
        for side in ("one", "other"):
            edges = edges.join(
                self._classes.select("set_id", "class_id").toDF(side, f"{side}_id"),
                side,
            )
        ids = array_sort(array("one_id", "other_id"))
        return edges.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "intersection", "union"
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``n_links``, the number of other rows it matches.

        Duplicates are counted but compared only once. A tile emits one count per probe set instead of pairs.
        Unlike ``groups``, this still requires a pairwise comparison of all distinct sets in a group.
        """
        weights = self._rows.groupBy("set_key").agg(count("*").alias("weight"))
        classes = materialize(self._classes.join(weights, "set_key"))
        labels = classes.select("set_id", col("set_id").alias("label"), "weight")
        tile_counts = self._compared(
            labels,
            self._all_visits,
            set_tiles.linked_weights,
            "set_id long, linked long",
        )
        class_counts = classes.join(
            tile_counts.groupBy("set_id").agg(F.sum("linked").alias("linked")),
            "set_id",
            "left",
        )
        n_links = col("weight") - 1 + coalesce("linked", lit(0))
        return self._per_row(
            class_counts.withColumn("n_links", n_links), "n_links", if_alone=lit(0)
        )

    @cached_property
    def _all_visits(self) -> DataFrame:
        return materialize(
            self._fitting(self._cells(), self._tile_index(self._cells()))
            .select(*_PROBE_COLUMNS)
            .distinct()
        )

    def _linkable_classes(self) -> DataFrame:
        by_shingle = self._rows.select(
            "serial", explode("counted").alias("shingle")
        ).groupBy("shingle")
        singletons = by_shingle.agg(
            count("*").alias("holders"), F.min("serial").alias("serial")
        ).filter("holders = 1")
        rows = self._rows.drop("counted").join(
            singletons.groupBy("serial").count(), "serial", "left"
        )
        candidates = rows.filter(
            (col("size") > 0) & (coalesce("count", lit(0)) <= self._slack)
        )
        id_aggs = (
            F.min("serial").alias("set_id"),
            F.min("doc_id").alias("class_id"),
            F.min("row_key").alias("row_key"),
        )
        return candidates.groupBy("set_key").agg(*id_aggs)

    def _prefixes(self) -> DataFrame:
        """Return each set's shared prefix shingles, if any. Unique shingles rank first and count toward the prefix length."""
        exploded = self._sets.select(
            "set_id", "size", explode("shingles").alias("shingle")
        )
        frequencies = (
            exploded.groupBy("shingle")
            .agg(count("*").alias("holders"))
            .filter("holders > 1")
        )
        rarest_first = sort_array(collect_list(struct("holders", "shingle")))[
            "shingle"
        ].alias("shared")
        shared = (
            skew_safe_join(exploded, frequencies, "shingle", "inner")
            .groupBy("set_id", "size")
            .agg(rarest_first)
        )
        prefix_length = self._slack + 1 - (col("size") - F.size("shared"))
        return shared.filter(prefix_length > 0).select(
            "set_id", "size", F.slice("shared", 1, prefix_length).alias("prefix")
        )

    def _filed_in_tiles(self, prefixes: DataFrame) -> DataFrame:
        """Assign sets to tiles, bucketing by size band and minimum prefix hash, which tends to co-locate near-duplicates."""
        banded = prefixes.withColumn("band", floor(log(BAND_RATIO, "size")))
        bucketed = self._in_parts(
            banded.withColumn("home", xxhash64("band", array_min("prefix"))), "home"
        )
        return bucketed.select(
            *banded.columns, "crowd", xxhash64("home", "part").alias("tile")
        )

    def _in_parts(self, sets: DataFrame, key: str) -> DataFrame:
        """Add the total load per key as ``crowd``, and a salt ``part`` that splits it into tile-sized partitions."""
        key_loads = sets.groupBy(key).agg(
            F.sum(greatest("size", lit(_MIN_LOAD))).alias("crowd")
        )
        salt = pmod(xxhash64("set_id", key), ceil(col("crowd") / self._tile_shingles))
        return skew_safe_join(sets, key_loads, key).withColumn("part", salt)

    def _own_labels(self) -> DataFrame:
        return self._classes.select("set_id", col("set_id").alias("label"))

    def _cells(self, tiled_sets: DataFrame | None = None) -> DataFrame:
        return (
            (self._filed if tiled_sets is None else tiled_sets)
            .withColumn("shingle", explode("prefix"))
            .drop("prefix")
        )

    def _tile_index(self, postings: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Build an inverted index with one ``host`` struct per prefix shingle and tile, including its set size range."""
        size_bounds = F.min("size").alias("smallest"), F.max("size").alias("largest")
        tile_stats = postings.groupBy("shingle", "crowd", "tile", "band").agg(
            *size_bounds, *extra_aggs
        )
        return tile_stats.select(
            "shingle", struct(*tile_stats.columns[1:]).alias("host")
        )

    def _fitting(self, postings: DataFrame, index: DataFrame) -> DataFrame:
        """Join each set to every candidate ``tile`` that shares a prefix shingle and passes the size filter."""
        size, percent = col("size"), self._percent
        size_filter = (100 * size >= percent * col("host.smallest")) & (
            100 * col("host.largest") >= percent * size
        )
        return (
            skew_safe_join(postings, index, "shingle", "inner")
            .filter(size_filter)
            .withColumn("tile", col("host.tile"))
        )

    def _first_visits(self) -> DataFrame:
        top_tiles = (
            self._tile_index(self._cells())
            .groupBy("shingle", "host.band")
            .agg(F.max("host").alias("host"))
        )
        by_band = self._fitting(self._cells(), top_tiles.drop("band")).groupBy(
            "set_id", "size", "host.band"
        )
        return by_band.agg(F.max("host")["tile"].alias("tile")).select(*_PROBE_COLUMNS)

    def _visits_between(self, labels: DataFrame) -> DataFrame:
        """Return cross-group probes. Only the smaller group probes, so a shingle's largest group emits no probes for it."""
        labelled = self._filed.join(labels, "set_id")
        group_rank = struct(
            count("*").alias("sets"), F.max("crowd").alias("crowd"), "label"
        ).alias("standing")
        postings = self._cells(
            materialize(
                skew_safe_join(
                    labelled, labelled.groupBy("label").agg(group_rank), "label"
                )
            )
        )
        max_rank = F.max("standing").alias("highest")
        probe_side = skew_safe_join(
            postings, postings.groupBy("shingle").agg(max_rank), "shingle"
        ).filter("standing < highest")
        probes = self._fitting(
            probe_side.hint("rebalance"), self._tile_index(postings, max_rank)
        )
        return (
            probes.filter("standing < host.highest").select(*_PROBE_COLUMNS).distinct()
        )

    def _merged(self, labels: DataFrame, probes: DataFrame) -> DataFrame:
        """Run the probes and merge the labels of the components that they connect."""
        if probes.isEmpty():
            return labels
        edges = self._compared(
            labels, probes, set_tiles.connecting_pairs, "one long, other long"
        )
        merged = labels.join(
            connected_components(edges).toDF("label", "merged"), "label", "left"
        )
        return materialize(
            merged.select("set_id", coalesce("merged", "label").alias("label"))
        )

    def _compared(
        self, labels: DataFrame, probes: DataFrame, compare: Callable, schema: str
    ) -> DataFrame:
        """Compare probe sets with tiles, replicating each tile per probe partition to spread hot tiles across tasks."""
        salted_probes = self._in_parts(probes, "tile").select("tile", "part", "set_id")
        replicas = (
            salted_probes.drop("set_id")
            .distinct()
            .join(self._filed.select("tile", "set_id"), "tile")
        )
        assignments = salted_probes.withColumn("visits", lit(True)).unionByName(
            replicas.withColumn("visits", lit(False))
        )
        assigned_sets = assignments.join(labels, "set_id").join(
            self._sets.hint("merge"), "set_id"
        )
        set_struct = struct(*labels.drop("set_id").columns, "shingles")
        probes = col("visits")
        comparison_blocks = (
            assigned_sets.repartition(
                task_count(assigned_sets.sparkSession), "tile", "part"
            )
            .groupBy("tile", "part")
            .agg(
                collect_list(when(probes, set_struct)),
                collect_list(when(~probes, set_struct)),
            )
            .toDF("tile", "part", "visitors", "filed")
        )
        return map_batches(
            comparison_blocks,
            partial(set_tiles.compare_meetings, compare, self._percent),
            schema,
        )

    def _per_row(
        self, classes: DataFrame, column: str, if_alone: Column | str = "doc_id"
    ) -> DataFrame:
        joined = skew_safe_join(
            self._rows.select("set_key", "doc_id", "size"),
            classes.select("set_key", column),
            "set_key",
        )
        return joined.select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce(column, if_alone).alias(column),
        )


def _summarize_shingle_sets(
    texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Compute each row's set digest and size, and sample its hashes from a range somewhat wider than the slack fraction."""
    sample_percent = min(100, (100 - percent) * 5 // 4 + 5)
    max_sampled_hash = (2**64 - 1) * sample_percent // 100 - 2**63

    def summarize(text: bytes) -> tuple[bytes, int, np.ndarray]:
        shingles = shingle_set(text, shingle_words)
        return (
            xxh3_128_digest(shingles),
            len(shingles),
            shingles[shingles <= max_sampled_hash],
        )

    fields = apply_row_udf(
        summarize, "set_key binary, size long, counted array<long>", col("text")
    )
    summaries = texts.select("doc_id", "row_key", inline(array(fields)))
    return summaries.withColumn("serial", monotonically_increasing_id())


def _compute_class_shingle_sets(
    classes: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute each class's shingle set from one representative text, as only these few sets are stored in full."""
    class_texts = texts.join(
        broadcast_if_small(classes.select("row_key", "set_id")), "row_key"
    ).dropDuplicates(["set_id"])
    fields = apply_row_udf(
        lambda text: (shingle_set(text, shingle_words),),
        "shingles array<long>",
        col("text"),
    )
    return class_texts.select("set_id", inline(array(fields))).withColumn(
        "size", F.size("shingles").cast("long")
    )
