"""Report how many rows each filter removes, for every possible filter ordering.

Each document gets a bitmask of the filters it fails. One pass over the corpus builds a histogram of
masks per group (``part``), and all metrics are derived from it. Filter subsets are enumerated in
Gray-code order, toggling one filter at a time. Tracking the number of active filters that each mask
fails lets the passing row count be updated incrementally. The rows removed at any step of any ordering
are then the difference between the passing counts of two subsets.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import permutations
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from ledgerlens.llm.frames import digest, materialize, text_bytes, sanitized_text
from ledgerlens.llm.tasks import Columns, apply_row_udf, map_batches
from ledgerlens.session import task_count

# The report has one row per ordering and step, so eight filters produce 322,560 rows per group.
MAX_FILTERS = 8

_UPPERCASE_BYTES = ascii_uppercase.encode()
_SYMBOLS = b"#$%&*|"
_STEP_COUNTS = ("kept", "removed", "redundant", "unique_fails")
_ROWS_PER_BATCH = 1 << 16


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    group_col: Column,
    metrics: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step``, including rows whose counts are all zero.

    ``part`` holds the value of ``group_col``. ``fail_conditions`` maps each filter's letter to the
    condition under which a row fails it. The output counts are:

    - ``kept`` and ``removed``: rows remaining after the step and rows dropped by it.
    - ``redundant``: rows that fail the step's filter but were removed earlier.
    - ``unique_fails``: rows that fail only this filter.
    - One column per entry in ``metrics``: removed rows that match its condition.
    - ``shapley``: rows removed by the filter, summed over all orderings. Divide by the number of
      orderings to get the filter's Shapley value.

    Null conditions are treated as false, and a null group as the empty string. Duplicate rows are counted
    separately, input column names cannot cause collisions, and empty input produces an empty report.
    """
    if not 0 < len(fail_conditions) <= MAX_FILTERS or any(
        len(letter) != 1 for letter in fail_conditions
    ):
        raise ValueError(
            f"give 1 to {MAX_FILTERS} filters, each named by one character"
        )
    metrics = metrics or {}
    mask = sum(
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(fail_conditions.values())
    )
    flags = [
        condition.alias(f"flag{i}") for i, condition in enumerate(metrics.values())
    ]
    flagged_df = df.select(
        coalesce(group_col.cast("string"), lit("")).alias("part"),
        mask.alias("mask"),
        *flags,
    )
    counts = array(count("*"), *map(count_if, flagged_df.columns[2:])).alias("sizes")
    mask_counts_df = (
        flagged_df.groupBy("part", "mask")
        .agg(counts)
        .repartition(task_count(df.sparkSession), "part")
    )
    histograms_df = mask_counts_df.groupBy("part").agg(
        collect_list(struct("mask", "sizes")).alias("cells")
    )
    counts_schema = ", ".join(
        f"`{name}` long" for name in (*_STEP_COUNTS, *metrics, "shapley")
    )
    build_report = partial(
        _build_report_batches,
        letters="".join(fail_conditions),
        measures=1 + len(metrics),
    )
    return map_batches(
        histograms_df,
        build_report,
        f"part string, filter_order string, step int, {counts_schema}",
    )


def audit_cleaning_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit five common cleaning rules per ``source``, using ``labels`` to count ``good_lost`` and ``toxic_lost``.

    A text fails A if it has under 50 words, B if under 65% of its words are distinct, C if over 5% of its
    code points are A to Z, D if it contains any of ``#$%&*|``, and E if a smaller ``doc_id`` in any source
    has the same text. Rows that share a text's smallest id all pass E, as do rows with a null id.

    Words are split on ASCII whitespace, and null text is treated as empty. If a document has multiple
    label rows, a label is positive when any of them is 1.
    """
    text_stats = apply_row_udf(
        _compute_text_stats,
        "words long, distinct_words long, capitals long, symbols long",
        text_bytes(),
    )
    text_cols = [
        length(sanitized_text()).cast("long").alias("code_points"),
        digest(text_bytes()).alias("text_key"),
    ]
    stats_df = materialize(
        docs.select("doc_id", "source", *text_cols, inline(array(text_stats)))
    )
    # Include the id in the join key so heavily duplicated texts don't skew the join.
    originals_df = stats_df.groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), lit(True).alias("is_original")
    )
    label_flags_df = labels.groupBy("doc_id").agg(
        *(bool_or(col(label) == 1).alias(label) for label in ("quality", "toxic"))
    )
    fail_conditions = {
        "A": col("words") < 50,
        "B": 100 * col("distinct_words") < 65 * col("words"),
        "C": 100 * col("capitals") > 5 * col("code_points"),
        "D": col("symbols") > 0,
        "E": col("doc_id").isNotNull() & col("is_original").isNull(),
    }
    joined_df = stats_df.join(
        originals_df.hint("merge"), ["text_key", "doc_id"], "left"
    )
    loss_metrics = {"good_lost": col("quality"), "toxic_lost": col("toxic")}
    return audit_filters(
        joined_df.join(label_flags_df.hint("merge"), "doc_id", "left"),
        fail_conditions,
        col("source"),
        loss_metrics,
    )


def count_passing_by_subset(mask_counts: np.ndarray) -> np.ndarray:
    """Count the rows that pass each filter subset, given row counts indexed by failure mask."""
    masks = np.arange(len(mask_counts))
    active_failures = np.zeros(len(mask_counts), np.int8)
    passing = mask_counts.sum(axis=0)
    subset_counts = np.empty_like(mask_counts)
    subset = 0
    subset_counts[subset] = passing
    for i in range(1, len(mask_counts)):
        toggled_bit = i & -i
        subset ^= toggled_bit
        failing_masks = np.flatnonzero(masks & toggled_bit)
        if subset & toggled_bit:
            passing = passing - mask_counts[
                failing_masks[active_failures[failing_masks] == 0]
            ].sum(axis=0)
            active_failures[failing_masks] += 1
        else:
            active_failures[failing_masks] -= 1
            passing = passing + mask_counts[
                failing_masks[active_failures[failing_masks] == 0]
            ].sum(axis=0)
        subset_counts[subset] = passing
    return subset_counts


def _compute_text_stats(text: bytes) -> tuple[int, int, int, int]:
    words = text.split()
    return (
        len(words),
        len(set(words)),
        *(
            len(text) - len(text.translate(None, chars))
            for chars in (_UPPERCASE_BYTES, _SYMBOLS)
        ),
    )


def _build_report_batches(
    batches: Iterator[pa.RecordBatch], letters: str, measures: int
) -> Iterator[Columns]:
    orderings = np.array(list(permutations(range(len(letters)))))
    ordering_names = pa.array(
        ["".join(ordering) for ordering in permutations(letters) for _ in letters]
    )
    chunk_size = max(1, _ROWS_PER_BATCH // orderings.size)
    for chunk in (
        batch.slice(offset, chunk_size)
        for batch in batches
        for offset in range(0, len(batch), chunk_size)
    ):
        masks, counts = chunk["cells"].flatten().flatten()
        parent_indices = np.repeat(
            np.arange(len(chunk)), chunk["cells"].value_lengths()
        )
        mask_counts = np.zeros((1 << len(letters), len(chunk), measures), np.int64)
        mask_counts[masks.to_numpy(), parent_indices] = (
            counts.flatten().to_numpy().reshape(-1, measures)
        )
        step_indices, group_indices = np.divmod(
            np.arange(orderings.size * len(chunk)), len(chunk)
        )
        step_counts = (
            column.ravel()
            for column in _compute_step_counts(
                count_passing_by_subset(mask_counts), orderings
            )
        )
        yield chunk["part"].take(group_indices), ordering_names.take(
            step_indices
        ), step_indices % len(letters) + 1, *step_counts


def _compute_step_counts(
    subset_counts: np.ndarray, orderings: np.ndarray
) -> list[np.ndarray]:
    """Return the report's counts as arrays with one row per (ordering, step) and one column per group."""
    filter_indices = orderings.ravel()
    applied_masks = (1 << orderings).cumsum(axis=1).ravel()
    filter_bits = 1 << filter_indices
    full_mask = len(subset_counts) - 1
    removed, *metric_counts = np.moveaxis(
        subset_counts[applied_masks ^ filter_bits] - subset_counts[applied_masks], -1, 0
    )
    passing = subset_counts[..., 0]
    shapley = np.array(
        [removed[filter_indices == i].sum(axis=0) for i in range(orderings.shape[1])]
    )
    redundant = passing[0] - passing[filter_bits] - removed
    unique_fails = passing[full_mask ^ filter_bits] - passing[full_mask]
    return [
        passing[applied_masks],
        removed,
        redundant,
        unique_fails,
        *metric_counts,
        shapley[filter_indices],
    ]
