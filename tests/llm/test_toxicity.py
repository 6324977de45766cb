"""Tests for toxicity scoring. All insults and obfuscated spellings are synthetic test data."""

import math
import zlib
from itertools import product
from random import Random

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from ledgerlens.llm import term_choice
from ledgerlens.llm.jobs import toxicity_scores
from ledgerlens.llm.labels import find_best_threshold, get_valid_labels
from ledgerlens.llm.lexicon import LexiconMatcher, normalize_words
from ledgerlens.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    train_toxicity_model,
    score_toxicity,
)
from tests.llm.corpora import (
    LABELS_SCHEMA,
    collect_sorted_by_id,
    create_df,
    generate_prose,
    write_corpus,
)
from tests.support import bag, records

INSULTS = ["grump", "wazzock", "plonker", "zorfa", "zorfen", "zorfish", "zorfo"]


def generate_labelled_corpus(count=300):
    """Generate documents and labels, with insults in every fifth document.

    Many of the toxic documents are near-duplicates of one text containing rare but harmless words.
    """
    rng, texts = Random(0), []
    for doc_id in range(count):
        text = (
            generate_prose(rng, rng.randint(10, 150))
            if doc_id % 25
            else f"quokka xylophone number {doc_id}"
        )
        texts.append(
            text if doc_id % 5 else " ".join([text, *rng.choices(INSULTS, k=4)])
        )
    return list(enumerate(texts)), [
        (doc_id, None, int(doc_id % 5 == 0)) for doc_id in range(count)
    ]


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT",
        "1d10t",
        "id!ot!!",
        "іdіоt",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "𝐢𝐝𝐢𝐨𝐭$$$",
        "_idio7_",
    ],
)
def test_normalizes_obfuscated_words(disguise):
    assert normalize_words(f"you {disguise}.") == ["you", "idiot"]


@pytest.mark.parametrize(
    ("disguise", "term"),
    [
        ("ΜΟRΟΝ", "moron"),
        ("ΗΑΤΕ", "hate"),
        ("1oser", "loser"),
        ("ki11", "kill"),
        ("h\u0336ate", "hate"),
    ],
)
def test_matches_terms_with_uppercase_homoglyphs_leetspeak_or_strikethrough(
    disguise, term
):
    matcher = LexiconMatcher(dict.fromkeys(["moron", "hate", "loser", "kill"], 1.0))
    assert matcher.heaviest(normalize_words(f"you {disguise}.")) == [(1.0, term)]


def test_obfuscated_text_scores_match_plain_text_reference(spark):
    rng = Random(0)
    weights = {"loser": 1.0, "trash": 0.5, "nitwit": 0.25}
    confusables = {
        "l": "1IL",
        "o": "0оΟ",
        "s": "5ѕ",
        "e": "3еΕ",
        "t": "7Τ",
        "a": "4а",
        "h": "Ηһ",
        "n": "ΝN",
        "i": "1іl",
    }
    word_lists = [
        rng.choices([*weights, "can", "stone", "hello"], k=size)
        for size in [*range(40), 300_000]
    ]
    texts = [
        "".join(
            rng.choice(letter + confusables.get(letter, ""))
            for letter in " ".join(words)
        )
        for words in word_lists
    ]

    def reference_score(words):
        non_exempt = (
            word
            for word, next_word in zip(words, [*words[1:], ""])
            if (word, next_word) != ("trash", "can")
        )
        density = sum(weights.get(word, 0) for word in non_exempt) / math.sqrt(
            len(words) or 1
        )
        return density / (density + 0.1)

    scored_df = score_toxicity(
        create_df(spark, enumerate(texts)), ToxicityModel(weights)
    ).select("doc_id", "score")
    assert bag(scored_df) == bag(enumerate(map(reference_score, word_lists)))


def test_excludes_words_in_exempt_phrases_from_training():
    words = "a trash can b trash trash bins c".split()
    assert LexiconMatcher({}, ["trash can", "trash bin*"]).unexcused(words) == [
        "a",
        "b",
        "trash",
        "c",
    ]


@pytest.mark.parametrize("page_terms", [4, 1000])
def test_paginated_term_selection_matches_greedy_reference(
    spark, monkeypatch, page_terms
):
    monkeypatch.setattr(term_choice, "PAGE_TERMS", page_terms)
    rng, rows = Random(0), []
    for term in [
        f"{stem}{suffix}" for stem in "abcdefgh" for suffix in ("*", "x", "y")
    ]:
        uses = [
            (example, rng.random())
            for example in sorted(rng.sample(range(20), rng.randint(1, 9)))
        ]
        rows.append((term, rng.uniform(0.7, 1), uses, [term, f"{term[0]}*"]))
    candidates, residuals, expected = list(rows), [1.0] * 20, []

    def marginal_gain(row):
        return row[1] ** 2 * sum(
            residuals[example] * share for example, share in row[2]
        )

    while (
        marginal_gain(best := max(candidates, key=marginal_gain))
        >= term_choice.MIN_GAIN
    ):
        expected.append(best[:2])
        candidates = [
            row for row in candidates if best[0] not in row[3] and row[0] not in best[3]
        ]
        for example, share in best[2]:
            residuals[example] *= 1 - share
    schema = "term string, weight double, uses array<struct<example int, share double>>, forms array<string>"
    assert (
        list(term_choice.select_terms(create_df(spark, rows, schema), 20).items())
        == expected
    )


def test_training_on_long_texts_collects_only_selected_terms_to_driver(
    spark, monkeypatch
):
    rng, collected = Random(0), []
    filler = " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(100_000)
    )
    to_arrow = DataFrame.toArrow
    monkeypatch.setattr(
        DataFrame, "toArrow", lambda df: collected.append(to_arrow(df)) or collected[-1]
    )
    model = learn_from(spark, [f"{filler} {i}" for i in range(3)], ["good morning"])
    assert 0 < sum(map(len, collected)) == len(model.weights) < 5


def test_normalization_preserves_numbers_prices_and_accents():
    assert normalize_words("Route 455 costs $5, café! $tup!d") == [
        "route",
        "455",
        "costs",
        "5",
        "café",
        "stupid",
    ]


def test_lexicon_matcher_matches_brute_force_search():
    rng = Random(0)
    weights = {"a": 0.1, "ab*": 0.2, "abb": 0.3, "a b": 0.4, "b a*": 0.5}
    exempt_phrases = ["a b a", "ba ab*", "b b"]

    def match_length(words, start, term):
        term_words = term.rstrip("*").split()
        candidate = " ".join(words[start : start + len(term_words)])
        return len(term_words) * (
            candidate.startswith(term[:-1]) if term.endswith("*") else candidate == term
        )

    matcher = LexiconMatcher(weights, exempt_phrases)
    for _ in range(300):
        words = rng.choices(["a", "b", "ab", "abb", "ba"], k=12)
        exempt_spans = [
            (start, start + match_length(words, start, phrase))
            for start in range(12)
            for phrase in exempt_phrases
        ]
        expected = {
            start: (weight, term)
            for start in range(12)
            for term, weight in weights.items()
            if (size := match_length(words, start, term))
            and not any(low <= start <= high - size for low, high in exempt_spans)
        }
        assert matcher.heaviest(words) == list(expected.values())


def test_score_is_length_normalized_weight(spark):
    model = ToxicityModel({"trash": 1.0, "idiot*": 0.5}, threshold=0.5)
    texts = [
        "you are tr4sh today",
        "empty the trash can",
        "idiots " + "word " * 99,
        None,
    ]
    docs_df = create_df(spark, enumerate(texts))
    assert bag(score_toxicity(docs_df, model).drop("text")) == bag(
        [
            (0, 0.5, 1, ["trash"]),
            (1, 0.0, 0, []),
            (2, 1 / 11, 0, ["idiot*"]),
            (3, 0.0, 0, []),
        ]
    )
    assert bag(drop_toxic(docs_df, model)) == bag(list(enumerate(texts))[1:])


def test_training_learns_insults_without_leaking_held_out_labels(spark, tmp_path):
    documents, labels = generate_labelled_corpus()
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id, _ in documents]
    flipped_labels = [
        (doc_id, None, toxic ^ held_out[doc_id]) for doc_id, _, toxic in labels
    ]
    scored_rows = collect_sorted_by_id(
        toxicity_scores(spark, write_corpus(tmp_path, documents, flipped_labels))
    )
    assert [row.held_out for row in scored_rows] == held_out
    assert [row.predicted for row in scored_rows] == [toxic for _, _, toxic in labels]
    assert {term for row in scored_rows for term in row.matched_terms} >= {
        "grump",
        "wazzock",
        "plonker",
        "zorf*",
    }


def learn_from(spark, toxic, clean):
    labels = [
        (doc_id, None, int(doc_id < len(toxic)))
        for doc_id in range(len(toxic) + len(clean))
    ]
    return train_toxicity_model(
        create_df(spark, enumerate(toxic + clean)),
        create_df(spark, labels, LABELS_SCHEMA),
    )


def test_learns_rare_insult_among_thousands_of_more_frequent_terms(spark):
    filler = " ".join(
        "".join(letters) + "ward" for letters in product("bcdfghjkl", repeat=4)
    )
    toxic = [f"{filler} {i}" for i in range(8)] + [
        f"wazzock wazzock {i}" for i in range(5)
    ]
    assert learn_from(spark, toxic, ["good morning"]).weights.get("wazzock") == 5 / 6


def test_duplicate_texts_do_not_change_weights(spark):
    toxic = [f"you grump, you grump {i}" for i in range(9)]
    clean = ["a grump is a sulky person", *(f"thank you {i}" for i in range(9))]
    assert learn_from(
        spark, toxic + toxic[:1] * 200, clean + clean[:1] * 200
    ).weights == {"grump": 9 / 11}


@pytest.mark.parametrize("toxic", [None, 0, 1])
def test_model_is_empty_without_both_label_classes(spark, toxic):
    assert not train_toxicity_model(
        create_df(spark, [(1, "grump")]),
        create_df(spark, [(1, None, toxic)], LABELS_SCHEMA),
    ).weights


def test_deduplicates_labels_and_drops_conflicts(spark):
    labels_df = create_df(
        spark,
        [
            (1, 0, 1),
            (1, 0, 1),
            (1, 0, None),
            (2, 0, 0),
            (2, 0, 1),
            (3, 0, 7),
            (None, 0, 1),
        ],
        LABELS_SCHEMA,
    )
    assert bag(get_valid_labels(labels_df, "toxic")) == bag([(1, True)])


def test_threshold_is_midpoint_between_classes(spark):
    scored_df = create_df(
        spark,
        [(0.0, False), (0.2, False), (0.6, True), (1.0, True)],
        "score double, is_positive boolean",
    )
    assert find_best_threshold(scored_df) == pytest.approx(0.4, abs=1e-3)


def test_held_out_accuracy_on_sample_tables(spark, medium_dir):
    true_labels = {label.doc_id: label.toxic for label in records(medium_dir, "labels")}
    scored_rows = [
        row
        for row in toxicity_scores(spark, medium_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    for label, min_recall in ((0, 0.97), (1, 0.8)):
        predictions = [
            row.predicted for row in scored_rows if true_labels[row.doc_id] == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0
