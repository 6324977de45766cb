"""Holdout splitting, label validation and threshold calibration."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, floor, least, lit

FOLDS = 5
SCORE_BINS = 4096


def is_held_out() -> Column:
    """Return whether a document is in the evaluation fold. Documents with a null id are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False))


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return a boolean ``is_positive`` for each ``doc_id`` whose ``label_col`` is 0 or 1.

    Repeated labels are deduplicated, and documents with conflicting labels are dropped.
    """
    return (
        labels.filter(col(label_col).isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("low"), F.max(label_col).alias("high"))
        .filter(col("low") == col("high"))
        .select("doc_id", (col("low") == 1).alias("is_positive"))
    )


def find_best_threshold(scored: DataFrame) -> float | None:
    """Find the threshold in (0, 1) that minimizes errors when ``score >= threshold`` is classified as positive.

    All rows are aggregated into a fixed-size histogram. Ties are broken by taking the middle
    threshold, for the widest margin. Returns None unless both classes are present.
    """
    score_bin = least(floor(col("score") * SCORE_BINS), lit(SCORE_BINS - 1))
    counts = np.zeros((2, SCORE_BINS), np.int64)
    for is_positive, bin_index, count in (
        scored.groupBy("is_positive", score_bin).count().collect()
    ):
        counts[int(is_positive), bin_index] = count
    if not counts.any(axis=1).all():
        return None
    negatives_below, positives_below = counts.cumsum(axis=1)[:, :-1]
    errors = positives_below + counts[0].sum() - negatives_below
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] + 1) / SCORE_BINS
