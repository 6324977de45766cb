"""Importance resampling towards a target distribution using hashed n-grams (Xie et al., 2023).

Each n-gram bucket has a *gain*: the log ratio of its probability in the target to that in the corpus, in
thousandths of a nat. A document's *weight* is the mean gain of its n-grams. Gumbel top-k sampling then
selects documents without replacement, with probability proportional to the exponential of their weight.
Only the two count vectors are collected to the driver, and scoring doesn't shuffle any text.
"""

import re
from dataclasses import dataclass
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    when,
)

from ledgerlens.llm.frames import materialize, text_bytes, with_struct_fields
from ledgerlens.llm.tasks import (
    Columns,
    apply_batch_udf,
    slices_by_bytes,
    aggregate_counts,
)
from ledgerlens.operators.timelines import number_rows

UNITS_PER_NAT = 1000

# Texts are lowercased before concatenation, so they can never contain this token.
_SENTINEL = b"Z"
_WORD_OR_SENTINEL = re.compile(rb"[0-9a-zZ\x80-\xff]+")
# Lookup table for appending a space to a running CRC-32, indexed by the checksum's low byte.
_SPACE_CRC_TABLE = np.array(
    [crc32(b" ", low_byte) for low_byte in range(256)], np.uint32
)


class BatchFeatures(NamedTuple):
    """The text index and hash bucket of each n-gram in a batch, and the word count of each text."""

    owners: np.ndarray
    buckets: np.ndarray
    word_counts: np.ndarray


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes space-joined n-grams of 1 to ``longest`` words into buckets using CRC-32.

    Only A to Z are lowercased. A word is a sequence of letters, digits and non-ASCII characters.
    """

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self):
        if self.longest < 1 or self.buckets < 1:
            raise ValueError("n-grams need at least one word and one bucket")

    def of(self, texts: pa.Array) -> BatchFeatures:
        """Extract features from a batch as one sentinel-delimited string, excluding n-grams that contain a sentinel."""
        joined = b"".join(
            b"%b %b " % (text.lower(), _SENTINEL) for text in texts.to_pylist()
        )
        tokens = _WORD_OR_SENTINEL.findall(joined)
        checksums = np.fromiter(map(crc32, tokens), np.uint32, len(tokens))
        sentinel_candidates = np.flatnonzero(checksums == crc32(_SENTINEL))
        text_ends = np.array(
            [
                position
                for position in sentinel_candidates
                if tokens[position] == _SENTINEL
            ],
            np.int64,
        )
        positions = np.arange(len(tokens))
        text_indices = np.searchsorted(text_ends, positions)
        remaining_words = text_ends[text_indices] - positions

        features = []
        for length in range(1, self.longest + 1):
            if length > 1:
                # Update the checksums incrementally to avoid building n-gram strings.
                prefix_checksums = _SPACE_CRC_TABLE[checksums & 0xFF] ^ (checksums >> 8)
                checksums = np.fromiter(
                    map(crc32, tokens[length - 1 :], prefix_checksums.tolist()),
                    np.uint32,
                )
            starts = np.flatnonzero(remaining_words >= length)
            features.append((text_indices[starts], checksums[starts] % self.buckets))
        return BatchFeatures(
            *map(np.concatenate, zip(*features)), np.diff(text_ends, prepend=-1) - 1
        )

    def counts(self, docs: DataFrame) -> np.ndarray:
        """Count the n-grams in each bucket across all documents."""

        def count_batch(batch: pa.RecordBatch) -> np.ndarray:
            chunk_features = (
                self.of(batch[0][row_slice]) for row_slice in slices_by_bytes(batch[0])
            )
            return sum(
                np.bincount(features.buckets, minlength=self.buckets)
                for features in chunk_features
            )

        return aggregate_counts(docs.select(text_bytes()), count_batch, self.buckets)


@dataclass(frozen=True)
class ImportanceModel:
    ngrams: HashedNgrams
    gains: np.ndarray


def train_importance_model(
    docs: DataFrame, target: DataFrame, ngrams: HashedNgrams = HashedNgrams()
) -> ImportanceModel:
    """Fit per-bucket gains from the n-gram frequencies of ``target`` and ``docs``, including duplicate rows.

    Counts use add-one smoothing, so either input may be empty. Gains are rounded down.
    """
    corpus_counts, target_counts = (ngrams.counts(df) + 1 for df in (docs, target))
    ratios = (
        target_counts
        * float(corpus_counts.sum())
        / (corpus_counts * float(target_counts.sum()))
    )
    return ImportanceModel(
        ngrams, np.floor(UNITS_PER_NAT * np.log(ratios)).astype(np.int64)
    )


def score_importance(
    docs: DataFrame, model: ImportanceModel, seed: int = 0
) -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight`` (mean gain) and ``score`` (weight plus Gumbel noise).

    Values are rounded down. Texts with no words, including null and empty ones, have weight 0. The noise
    depends only on the seed and ``doc_id``, so duplicate rows get the same score and all null ids get the
    same noise. Existing columns with these names are overwritten, other columns are preserved, and empty
    input produces empty output.
    """

    def compute_weights(texts: pa.Array) -> Columns:
        features = model.ngrams.of(texts)
        ngram_counts = np.bincount(features.owners, minlength=len(texts))
        total_gains = np.bincount(
            features.owners, model.gains[features.buckets], len(texts)
        ).astype(np.int64)
        return (
            features.word_counts,
            ngram_counts,
            total_gains // np.maximum(ngram_counts, 1),
        )

    weighted_df = with_struct_fields(
        docs,
        apply_batch_udf(
            compute_weights, "n_words long, n_features long, weight long", text_bytes()
        ),
    )
    return weighted_df.withColumn("score", col("weight") + _gumbel_noise(seed))


def sample_by_score(
    scored_df: DataFrame, percent: int = 25, min_words: int = 20
) -> DataFrame:
    """Add a 1-based ``rank`` for sampled rows, leaving it null for all others.

    Selects the top ``percent`` (rounded down) of rows with at least ``min_words`` words, ordered by score
    descending, then ``doc_id`` ascending with nulls last. Duplicate rows get consecutive ranks. Only rows at
    or above the cutoff score are shuffled. Other columns are preserved, and empty input produces empty output.
    """
    if not 0 <= percent <= 100:
        raise ValueError("the percent to draw lies between 0 and 100")
    indexed_df = materialize(
        scored_df.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("serial")
        )
    )
    score = col("row.score")
    doc_id = col("row.doc_id")
    is_eligible = col("row.n_words") >= min_words
    # Safe to collect: scores are log ratios of 64-bit counts, so there are under 120,000 distinct values.
    histogram = (
        indexed_df.filter(is_eligible)
        .groupBy(score)
        .count()
        .toArrow()
        .sort_by([("score", "descending")])
    )
    scores, counts = (column.to_numpy() for column in histogram.columns)
    sample_size = int(counts.sum()) * percent // 100
    cutoff_score = (
        int(scores[np.searchsorted(counts.cumsum(), sample_size)]) if len(scores) else 0
    )
    is_candidate = is_eligible & (score >= cutoff_score)

    ranked_df = number_rows(
        indexed_df.filter(is_candidate),
        [],
        [-score, doc_id.isNull(), doc_id, "serial"],
        "place",
    )
    combined_df = ranked_df.unionByName(
        indexed_df.filter(~is_candidate), allowMissingColumns=True
    )
    rank = when(col("place") <= sample_size, col("place"))
    return combined_df.select(col("row").withField("rank", rank).alias("row")).select(
        "row.*"
    )


def _gumbel_noise(seed: int) -> Column:
    hash_input = concat_ws("", lit(f"{seed}:"), "doc_id")
    uniform_sample = (
        conv(substring(sha2(hash_input, 256), 1, 8), 16, 10).cast("double") + 0.5
    ) / float(1 << 32)
    return floor(-UNITS_PER_NAT * ln(-ln(uniform_sample)))
