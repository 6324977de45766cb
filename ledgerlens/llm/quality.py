"""Quality filtering: fixed rules first, then an isolation forest on the rules' statistics.

The forest detects anomalous documents, including kinds that no rule or label anticipates.
Labels calibrate the anomaly score threshold at which a document is dropped.
"""

import operator
import string
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, lit, sqrt

from ledgerlens.llm.frames import (
    bounded_sample,
    materialize,
    sanitized_text,
    with_struct_fields,
)
from ledgerlens.llm.isolation_forest import IsolationForest
from ledgerlens.llm.labels import find_best_threshold, get_valid_labels
from ledgerlens.llm.tasks import (
    Columns,
    WorkerSingleton,
    apply_batch_udf,
    apply_row_udf,
)
from ledgerlens.operators.relational import skew_safe_join

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW_WORDS = 8
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_marks",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echoes",
)

# (numerator, denominator) pairs. Features are ratios so that length alone doesn't make a document anomalous.
_RATIO_FEATURES = (
    ("n_words", "word_chars"),
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_marks", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_echoes", "n_words"),
)
# In order: first bytes of non-whitespace UTF-8 characters, symbols, uppercase letters and punctuation.
_BYTE_CLASSES = (
    bytes([*range(0x80), *range(0xC0, 0x100)]).translate(
        None, string.whitespace.encode()
    ),
    b"#*$%&|<>",
    string.ascii_uppercase.encode(),
    string.punctuation.encode(),
)
_BYTE_CLASS_TABLE = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
    np.int64,
)


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the anomaly score at or above which a document is dropped."""

    forest: IsolationForest
    threshold: float = 0.5


def compute_rule_stats(docs: DataFrame) -> DataFrame:
    """Add the rule statistics and ``base_failed``, which flags texts with under 20 words or over 30% repeated words.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, while ``n_symbols``,
    ``n_capitals`` and ``n_marks`` count those in ``#*$%&|<>``, A to Z and ASCII punctuation. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a repeated word 8-gram, and ``n_echoes`` counts words
    equal to the previous word. For a null or empty text all counts are 0, so it fails.

    Every row, including duplicates, is processed independently and in full. Existing columns with the
    same names are overwritten, all others pass through, and empty input gives empty output.
    """
    schema = ", ".join(f"{name} long" for name in STATISTIC_COLUMNS)
    stats_df = with_struct_fields(
        docs,
        apply_row_udf(_compute_text_stats, schema, sanitized_text().cast("binary")),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return stats_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def train_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    trees: int = 128,
    samples_per_tree: int = 2048,
    max_examples: int = 32_768,
    seed: int = 0,
) -> QualityModel:
    """Fit an isolation forest on the statistics of documents that pass the rules, and calibrate its threshold.

    As in the standard algorithm, each tree is fitted on ``samples_per_tree`` random documents. They come
    from a deduplicated training set of at most ``max_examples``, sampled by hash from the documents whose
    ``quality`` in ``labels`` is 1, or from all passing documents if there are none. The threshold is
    chosen to agree best with all labels. The default is used unless both 0 and 1 labels are present.
    """
    passed_df = stats_df.where(~col("base_failed")).select(
        "doc_id", *STATISTIC_COLUMNS, "base_failed"
    )
    labelled_df = materialize(
        skew_safe_join(
            passed_df, get_valid_labels(labels, "quality"), "doc_id", "inner"
        )
    )
    positive_df = labelled_df.where("is_positive")
    sample_df = bounded_sample(
        (passed_df if positive_df.isEmpty() else positive_df).select(_build_features()),
        max_examples,
        seed,
    )
    feature_matrix = np.unique(
        _to_feature_matrix(sample_df.toArrow()["features"].combine_chunks()), axis=0
    )
    model = QualityModel(
        IsolationForest.grow(feature_matrix, trees, samples_per_tree, seed)
    )
    scored_df = score_quality(labelled_df, model).withColumnRenamed(
        "anomaly_score", "score"
    )
    threshold = find_best_threshold(
        scored_df.withColumn("is_positive", ~col("is_positive"))
    )
    return replace(model, threshold=threshold or model.threshold)


def score_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``anomaly_score`` and ``kept``, which flags documents that pass the rules and score below the threshold."""
    forest = WorkerSingleton(stats_df.sparkSession, lambda: model.forest)

    def score_batch(features: pa.ListArray) -> Columns:
        return [forest.get().scores(_to_feature_matrix(features))]

    scored_df = with_struct_fields(
        stats_df,
        apply_batch_udf(score_batch, "anomaly_score double", _build_features()),
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("anomaly_score") < model.threshold)
    )


def _build_features() -> Column:
    """Build the ratio features. A square-root transform spreads out small ratios, where most of the variation is."""
    return array(
        *(
            sqrt(col(numerator) / greatest(denominator, lit(1)))
            for numerator, denominator in _RATIO_FEATURES
        )
    ).alias("features")


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(_RATIO_FEATURES))


def _compute_text_stats(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    char_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_CLASS_TABLE
    )
    adjacent_repeats = sum(map(operator.eq, words, words[1:]))
    return (
        len(words),
        *char_counts.tolist(),
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        adjacent_repeats,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count words in repeated n-grams. Prefix doubling assigns exact n-gram ids, exiting early if all are unique."""
    if len(words) <= REPEAT_WINDOW_WORDS:
        return 0
    ngram_ids = pd.factorize(np.array(words, object))[0]
    width = 1
    while width < REPEAT_WINDOW_WORDS:
        step = min(width, REPEAT_WINDOW_WORDS - width)
        ngram_ids, distinct = pd.factorize(
            ngram_ids[:-step] * len(words) + ngram_ids[step:]
        )
        if len(distinct) == len(ngram_ids):
            return 0
        width += step
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    return int(np.minimum(np.diff(starts), width).sum()) + width
