import math
import re
import string
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from ledgerlens.llm.isolation_forest import MAX_TREE_DEPTH, IsolationForest
from ledgerlens.llm.jobs import quality_verdicts
from ledgerlens.llm.labels import is_held_out
from ledgerlens.llm.quality import (
    score_quality,
    train_quality_model,
    compute_rule_stats,
)
from ledgerlens.llm.tables import read_documents, read_labels
from ledgerlens.sources.scratch import materialize
from tests.llm.corpora import (
    LABELS_SCHEMA,
    collect_sorted_by_id,
    create_df,
    generate_mixed_texts,
    generate_prose,
    write_corpus,
)
from tests.support import bag


def reference_rule_counts(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    duplicate_lines = sum(line in lines[:index] for index, line in enumerate(lines))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_rule_counts_match_reference(spark, tmp_path):
    rng, eight_words = Random(0), "a b c d e f g h"
    texts = [
        *generate_mixed_texts(),
        *(
            " ".join(rng.choices(["a", "b#\n", "<c>"], [5, 2, 1], k=size))
            for size in range(6, 200, 5)
        ),
        *(" ".join(map(str, range(size))) for size in (19, 20)),
        *(
            f"{eight_words} i {' '.join(map(str, range(size)))} {eight_words} i"
            for size in (41, 42)
        ),
        "same\nsame\r\nsame\n \n \n\nsame",
    ]
    rows = collect_sorted_by_id(
        quality_verdicts(spark, write_corpus(tmp_path, enumerate(texts)))
    )
    assert [row[1:7] for row in rows] == [
        reference_rule_counts(text or "") for text in texts
    ]
    assert not any(row.kept for row in rows if row.base_failed)


def reference_anomaly_score(text, forest):
    words, characters, symbols, duplicate_lines, repeated_words, _ = (
        reference_rule_counts(text)
    )
    uppercase, punctuation = (
        sum(map(text.count, charset))
        for charset in (string.ascii_uppercase, string.punctuation)
    )
    lines = sum(bool(line.strip()) for line in text.split("\n"))
    adjacent_repeats = sum(a == b for a, b in pairwise(text.split()))
    ratios = [(count, characters) for count in (words, symbols, uppercase, punctuation)]
    ratios += [
        (duplicate_lines, lines),
        (repeated_words, words),
        (adjacent_repeats, words),
    ]
    feature_vector = [math.sqrt(count / max(total, 1)) for count, total in ratios]
    lengths = []
    for features, splits, path_lengths in zip(
        forest.features, forest.splits.tolist(), forest.path_lengths.tolist()
    ):
        node = 1
        while splits[node] < math.inf:
            node = 2 * node + (feature_vector[features[node]] > splits[node])
        lengths.append(path_lengths[node << (MAX_TREE_DEPTH + 1 - node.bit_length())])
    return 2 ** (-sum(lengths) / len(lengths) / forest.usual_length)


def test_scores_and_kept_flags_match_reference_tree_traversal(spark):
    rng = Random(2)
    texts = [generate_prose(rng, size) for size in [*range(0, 300, 5), 60_000]]
    texts += [text.replace(" ", " # ") for text in texts[::7]]
    stats_df = materialize(compute_rule_stats(create_df(spark, enumerate(texts))))
    labels_df = create_df(
        spark,
        [(doc_id, int(doc_id <= 60)) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    model = train_quality_model(stats_df, labels_df, trees=8)
    expected_scores = [reference_anomaly_score(text, model.forest) for text in texts]
    expected_kept = [
        score < model.threshold and not reference_rule_counts(text)[-1]
        for text, score in zip(texts, expected_scores)
    ]
    scored_df = score_quality(stats_df, model).select("doc_id", "anomaly_score", "kept")
    assert (
        bag(scored_df) == bag(zip(range(len(texts)), expected_scores, expected_kept))
        and 50 < sum(expected_kept) < 61
    )


def test_outliers_have_highest_anomaly_scores():
    points = np.random.default_rng(0).normal([0.3, 0.5, 0], [0.02, 0.02, 0], (1000, 3))
    forest = IsolationForest.grow(points, trees=64, points_per_tree=128, seed=0)
    near_score, far_score, constant_feature_score = forest.scores(
        np.array([[0.45, 0.5, 0], [0.9, 0.1, 0], [0.3, 0.5, 0.6]])
    )
    assert (
        0 < forest.scores(points).max() < min(near_score, constant_feature_score)
        and near_score < far_score < 1
    )


@pytest.mark.parametrize("count", [0, 1])
def test_anomaly_score_is_zero_with_too_few_training_samples(count):
    assert (
        IsolationForest.grow(np.zeros((count, 2)), 4, 8, seed=0).scores(np.ones((1, 2)))
        == 0
    )


def test_rejects_low_quality_pattern_absent_from_labels(spark):
    # The low-quality texts are synthetic: labeled ones are symbol-heavy, unlabeled ones are uppercase with "!!".
    rng = Random(1)
    texts = [generate_prose(rng, rng.randint(60, 300)) for _ in range(150)]
    texts += [text.replace(" ", " | ") for text in texts[:10]]
    texts += [text.upper().replace(" ", "!! ") for text in texts[:5]]
    labels_df = create_df(
        spark, [(doc_id, int(doc_id < 150)) for doc_id in range(50, 160)], LABELS_SCHEMA
    )
    stats_df = materialize(compute_rule_stats(create_df(spark, enumerate(texts))))
    scored_rows = collect_sorted_by_id(
        score_quality(stats_df, train_quality_model(stats_df, labels_df))
    )
    assert [(row.base_failed, row.kept) for row in scored_rows] == [
        (False, True)
    ] * 150 + [(False, False)] * 15


def test_held_out_accuracy_on_sample_tables(spark, medium_dir):
    stats_df = materialize(compute_rule_stats(read_documents(spark, medium_dir)))
    labels_df = read_labels(spark, medium_dir)
    scored_df = score_quality(
        stats_df, train_quality_model(stats_df, labels_df.filter(~is_held_out()))
    )
    confusion_matrix = bag(
        scored_df.filter(is_held_out() & ~scored_df.base_failed)
        .join(labels_df, "doc_id")
        .select("quality", "kept")
    )
    assert (
        confusion_matrix[1, True] >= 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 4 * confusion_matrix[0, True]
    )
