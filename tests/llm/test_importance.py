import math
import re
from collections import Counter
from hashlib import sha256
from random import Random
from zlib import crc32

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from ledgerlens.llm.importance import (
    HashedNgrams,
    sample_by_score,
    train_importance_model,
    score_importance,
)
from ledgerlens.llm.jobs import importance_draw
from tests.llm.corpora import create_df, generate_mixed_texts, generate_prose
from tests.support import bag, records


def reference_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_ngram_buckets(text, max_n=2, num_buckets=10_000):
    words = reference_words(text)
    ngrams = (
        words[start : start + n]
        for n in range(1, max_n + 1)
        for start in range(len(words) - n + 1)
    )
    return [crc32(" ".join(ngram).encode()) % num_buckets for ngram in ngrams]


def reference_sample(docs, targets):
    features = [reference_ngram_buckets(text) for _, text in docs]
    corpus_counts = Counter(
        bucket for doc_features in features for bucket in doc_features
    )
    target_counts = Counter(
        bucket for text in targets for bucket in reference_ngram_buckets(text)
    )
    corpus_total = corpus_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = (
        (target_counts[bucket] + 1)
        * corpus_total
        / ((corpus_counts[bucket] + 1) * target_total)
        for bucket in range(10_000)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    rows = []
    for (doc_id, text), doc_features in zip(docs, features):
        weight = sum(log_ratios[bucket] for bucket in doc_features) // max(
            len(doc_features), 1
        )
        id_hash = int(
            sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        rows.append(
            [doc_id, len(doc_features), weight, score, None, len(reference_words(text))]
        )
    eligible = sorted(
        (row for row in rows if row[5] >= 20),
        key=lambda row: (-row[3], row[0] is None, row[0] or 0),
    )
    for rank, row in enumerate(eligible[: len(eligible) // 4], 1):
        row[4] = rank
    return bag(rows)


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_batched_ngrams_do_not_cross_document_boundaries(longest):
    texts = [text or "" for text in generate_mixed_texts()] + [
        "Z",
        "a Z b",
        "",
        "",
        "z",
    ]
    for batch in (texts, [""], ["one"]):
        actual = HashedNgrams(longest, 977).of(
            pa.array([text.encode() for text in batch])
        )
        expected = [
            (i, bucket)
            for i, text in enumerate(batch)
            for bucket in reference_ngram_buckets(text, longest, 977)
        ]
        assert Counter(zip(actual.owners.tolist(), actual.buckets.tolist())) == Counter(
            expected
        )
        assert actual.word_counts.tolist() == [
            len(reference_words(text)) for text in batch
        ]


def test_job_matches_reference(spark, medium_dir):
    docs = [(row.doc_id, row.text) for row in records(medium_dir, "documents")]
    targets = [row.text for row in records(medium_dir, "benchmark")]
    ranked_df = importance_draw(spark, medium_dir)
    assert bag(ranked_df) == reference_sample(docs, targets) and {
        dtype for _, dtype in ranked_df.dtypes
    } == {"bigint"}


@pytest.mark.parametrize(
    "targets",
    [[], [None, "an an co", "the last words"]],
    ids=["no target", "odd target"],
)
def test_edge_case_rows_and_very_long_text_match_reference(spark, tiny_slices, targets):
    docs = list(
        enumerate(
            [
                *generate_mixed_texts(),
                generate_prose(Random(1), 450_000) + " the last words",
            ]
        )
    )
    docs += [*docs[20:50], (None, docs[20][1]), (None, None), (-5, docs[21][1])]
    docs_df = create_df(spark, docs)
    ranked_df = sample_by_score(
        score_importance(
            docs_df,
            train_importance_model(docs_df, create_df(spark, enumerate(targets))),
            seed=7,
        )
    )
    report_df = ranked_df.select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words"
    )
    assert bag(report_df) == reference_sample(docs, targets)


@pytest.mark.parametrize(
    ("percent", "drawn"),
    [(0, []), (59, [9, 1]), (60, [9, 1, 2]), (100, [9, 1, 2, 2, None])],
)
def test_sampling_breaks_ties_by_lowest_id_and_excludes_short_texts(
    spark, percent, drawn
):
    rows = [(None, 5, 20), (2, 5, 20), (2, 5, 20), (1, 5, 20), (9, 6, 20), (0, 7, 19)]
    scored_df = create_df(
        spark, rows, "doc_id long, score long, n_words long"
    ).withColumn("RANK", lit("own"))
    ranked_df = sample_by_score(scored_df, percent)
    assert bag(ranked_df.select("rank", "doc_id").filter("rank > 0")) == bag(
        enumerate(drawn, 1)
    )
    assert bag(ranked_df.drop("rank")) == bag(rows)
