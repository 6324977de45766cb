"""Toxicity scoring with a weighted lexicon, either handwritten or trained on labelled documents.

A document's *density* is the total weight of its matches divided by the square root of its word count.
An isolated match in a long text therefore counts little, while a long text that is abusive throughout scores
higher than a short one. The score is ``density / (density + threshold)``, which is 0.5 at the threshold.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    inline,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring_index,
    when,
)

from ledgerlens.llm.frames import (
    broadcast_if_small,
    digest,
    filter_by_keys,
    materialize,
    sanitized_text,
    with_struct_fields,
)
from ledgerlens.llm.labels import find_best_threshold, get_valid_labels
from ledgerlens.llm.lexicon import (
    STEM_WILDCARD,
    CONFUSABLE_LETTERS,
    LexiconMatcher,
    normalize_words,
)
from ledgerlens.llm.tasks import (
    Columns,
    WorkerSingleton,
    apply_row_udf,
    map_batches,
    slices_by_bytes,
)
from ledgerlens.llm.term_choice import select_terms
from ledgerlens.operators.relational import top_n
from ledgerlens.session import task_count

# Common phrases in which an otherwise insulting word is harmless.
EXCEPTION_PHRASES = (
    "clown fish",
    "circus clown",
    "dumb terminal",
    "dumb luck",
    "garbage collect*",
    "garbage can",
    "idiot proof",
    "knee jerk",
    "jerk chicken",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can*",
)
STEM_LENGTHS = range(4, 9)

# Each of a selected term's first few matches explains this fraction of a document's remaining unexplained toxicity.
_EXPLAINED_PER_MATCH = 0.2
_MIN_PREDICTIVE_MATCHES = 4
_MIN_PRECISION = 0.7
_COUNT_BATCH_BYTES = 1 << 23


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights in ``LexiconMatcher`` format, and the minimum density at which a text is classified as toxic."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    threshold: float = 0.1

    def __post_init__(self):
        if self.threshold <= 0 or min(self.weights.values(), default=0) < 0:
            raise ValueError("the threshold must be positive, and no weight negative")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` in [0, 1), ``predicted`` (1 if the score is at least 0.5, else 0) and sorted ``matched_terms``.

    The score depends only on the full text, so duplicate rows get the same score. Texts without matches,
    including null and empty ones, score 0. Existing columns with these names are overwritten and all others
    pass through. Empty input produces empty output.
    """
    return with_struct_fields(docs, _prediction_column(docs.sparkSession, model))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, leaving the columns unchanged."""
    return docs.filter(_prediction_column(docs.sparkSession, model)["predicted"] == 0)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
    max_examples: int = 5_000,
) -> ToxicityModel:
    """Learn terms, weights and a threshold from documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Words and stems are counted across the deduplicated labelled texts, and a term's weight is the fraction
    of its occurrences in toxic texts. All predictive terms, with no cap on their number, are then pruned on a
    sample of at most ``max_examples`` toxic texts: a term is kept only if it explains toxicity that
    stronger terms don't, which discards words that merely co-occur with abuse. The threshold is
    calibrated on all labelled documents, and only the selected terms are collected to the driver.
    The lexicon is empty unless both classes have examples.
    """
    valid_labels = broadcast_if_small(
        get_valid_labels(labels, "toxic").hint("rebalance")
    )
    labelled = (
        docs.select("doc_id", sanitized_text().alias("text"))
        .join(valid_labels, "doc_id")
        .drop("doc_id")
    )
    id_columns = {
        "text_key": digest(col("text")),
        "serial": monotonically_increasing_id(),
    }
    examples = materialize(labelled.withColumns(id_columns))
    deduplicated = materialize(
        examples.groupBy("text_key", "is_positive").agg(F.min("serial").alias("serial"))
    )
    class_counts = dict(deduplicated.groupBy("is_positive").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel({}, exceptions)
    predictive_patterns = materialize(
        _find_predictive_patterns(
            filter_by_keys(examples, col("serial"), deduplicated.select("serial"))
        )
    )
    # Digests are pseudorandom, so taking the smallest gives a uniform sample of the distinct texts.
    sample_ids = top_n(
        deduplicated.filter("is_positive"), ["text_key"], max_examples
    ).selectExpr("serial", "place - 1 AS example")
    sample = examples.join(broadcast(sample_ids), "serial").repartition(
        task_count(docs.sparkSession), "example"
    )
    candidates = materialize(
        _build_candidate_terms(sample, predictive_patterns, exceptions)
    )
    model = ToxicityModel(
        select_terms(candidates, min(max_examples, class_counts[True])), exceptions
    )
    score_cutoff = find_best_threshold(score_toxicity(examples, model))
    return replace(model, threshold=model.threshold * score_cutoff / (1 - score_cutoff))


def _prediction_column(spark: SparkSession, model: ToxicityModel) -> Column:
    matcher = WorkerSingleton(
        spark, partial(LexiconMatcher, model.weights, model.exceptions)
    )
    threshold = model.threshold

    def score_text(text: str) -> tuple[float, int, list[str]]:
        words = normalize_words(text)
        matches = matcher.get().heaviest(words)
        density = sum(weight for weight, _ in matches) / math.sqrt(len(words) or 1)
        score = density / (density + threshold)
        return score, int(score >= 0.5), sorted({term for _, term in matches})

    return apply_row_udf(
        score_text,
        "score double, predicted int, matched_terms array<string>",
        sanitized_text(),
    )


def _find_predictive_patterns(examples: DataFrame) -> DataFrame:
    """Return the words and stems whose smoothed precision is at least ``_MIN_PRECISION``.

    A word's count is its document frequency. A stem's count is the sum over all words with that prefix.
    """
    totals = [F.sum(label).alias(label) for label in ("toxic", "clean")]
    partial_counts = map_batches(
        examples.select("text", "is_positive"),
        _count_words,
        "word string, toxic long, clean long",
    )
    word_counts = partial_counts.groupBy("word").agg(*totals)
    pattern_counts = (
        word_counts.withColumn(
            "pattern", explode(_word_and_stems(_canonical_pattern("word")))
        )
        .groupBy("pattern")
        .agg(*totals)
    )
    weight = col("toxic") / (col("toxic") + col("clean") + 1)
    return pattern_counts.filter(weight >= _MIN_PRECISION).select(
        "pattern", weight.alias("weight")
    )


def _build_candidate_terms(
    sample: DataFrame, predictive_patterns: DataFrame, exceptions: Sequence[str]
) -> DataFrame:
    """Build the input for ``select_terms``: each predictive term in the sample, in its most common spelling."""
    exception_matcher = WorkerSingleton(
        sample.sparkSession, partial(LexiconMatcher, {}, exceptions)
    )

    def count_words(text: str) -> tuple[list[tuple[str, int]]]:
        return (
            list(
                Counter(
                    exception_matcher.get().unexcused(normalize_words(text))
                ).items()
            ),
        )

    word_counts = apply_row_udf(
        count_words, "words array<struct<word string, n int>>", col("text")
    )["words"]
    terms = sample.select("example", inline(word_counts)).withColumn(
        "term", explode(_word_and_stems(col("word")))
    )
    explained_share = 1 - F.pow(
        1 - _EXPLAINED_PER_MATCH, least(F.sum("n"), lit(_MIN_PREDICTIVE_MATCHES))
    )
    occurrences = sort_array(collect_list(struct("example", "share"))).alias("uses")
    stems = F.slice(
        _word_and_stems(substring_index("pattern", STEM_WILDCARD, 1)),
        2,
        len(STEM_LENGTHS),
    )
    return (
        terms.withColumn("pattern", _canonical_pattern("term"))
        .join(broadcast_if_small(predictive_patterns), "pattern")
        .groupBy("pattern", "weight", "example")
        .agg(F.min("term").alias("term"), explained_share.alias("share"))
        .groupBy("pattern", "weight")
        .agg(mode("term", deterministic=True).alias("term"), occurrences)
        .select(
            "term",
            "weight",
            "uses",
            array_prepend(stems, col("pattern")).alias("forms"),
        )
    )


def _word_and_stems(word: Column) -> Column:
    """Return an array of the word followed by its stems."""
    stems = (
        when(
            F.length(word) >= length, concat(word.substr(1, length), lit(STEM_WILDCARD))
        )
        for length in STEM_LENGTHS
    )
    return array_compact(array(word, *stems))


def _canonical_pattern(term_col: str) -> Column:
    """Normalize spellings that the matcher treats as equivalent to a single pattern."""
    return F.replace(term_col, *map(lit, CONFUSABLE_LETTERS))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slices_by_bytes(batch["text"], _COUNT_BATCH_BYTES)
    ):
        toxic, clean = Counter(), Counter()
        for example in chunk.to_pylist():
            (toxic if example["is_positive"] else clean).update(
                set(normalize_words(example["text"]))
            )
        yield [*toxic, *clean], [*toxic.values()] + [0] * len(clean), [0] * len(
            toxic
        ) + [*clean.values()]
