from collections import Counter
from itertools import permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, length, lit, make_valid_utf8

from ledgerlens.llm.filter_audit import (
    audit_cleaning_rules,
    audit_filters,
    count_passing_by_subset,
)
from ledgerlens.llm.jobs import filter_interactions
from ledgerlens.plans import get_reference_sql
from tests.llm.corpora import (
    LABELS_SCHEMA,
    create_df,
    generate_mixed_texts,
    generate_edge_case_documents,
    write_corpus,
)
from tests.support import assert_matches_sql, bag


def apply_filter_permutations(docs, letters):
    """Build the expected audit for every filter order. Each doc is (group, failed filter letters, flags to count)."""
    report = []
    for group in {group for group, _, _ in docs}:
        group_docs, steps, shapley = (
            [doc[1:] for doc in docs if doc[0] == group],
            [],
            Counter(),
        )
        for order in map("".join, permutations(letters)):
            remaining, already_removed = group_docs, []
            for step, letter in enumerate(order, 1):
                removed, remaining = [doc for doc in remaining if letter in doc[0]], [
                    doc for doc in remaining if letter not in doc[0]
                ]
                redundant = sum(letter in failed for failed, _ in already_removed)
                unique = sum(failed == letter for failed, _ in group_docs)
                flag_counts = [
                    sum(flags[i] for _, flags in removed)
                    for i in range(len(group_docs[0][1]))
                ]
                steps.append(
                    (
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        *flag_counts,
                    )
                )
                already_removed, shapley[letter] = already_removed + removed, shapley[
                    letter
                ] + len(removed)
        report += [
            (group, order, step, *counts, shapley[order[step - 1]])
            for order, step, *counts in steps
        ]
    return bag(report)


def test_counts_passing_documents_for_every_filter_subset():
    mask_counts = np.random.default_rng(0).integers(0, 99, (32, 3))
    expected = [
        sum(mask_counts[mask] for mask in range(32) if not mask & subset)
        for subset in range(32)
    ]
    assert np.array_equal(count_passing_by_subset(mask_counts), expected)


@pytest.mark.parametrize("letters", ["x", "pqrs"])
def test_custom_filter_audit_matches_brute_force_permutations(spark, letters):
    rng = Random(0)
    docs = [
        (
            f"p{rng.randrange(40)}",
            "".join(letter for letter in letters if rng.random() < 0.3),
        )
        for _ in range(300)
    ]
    df = create_df(
        spark,
        [(group, failed or None) for group, failed in docs],
        "mask string, part string",
    )
    failures = {letter: col("part").contains(letter) for letter in letters}
    audit_df = audit_filters(
        df, failures, col("mask"), {"failing twice": length("part") == 2}
    )
    assert bag(audit_df) == apply_filter_permutations(
        [(*doc, [len(doc[1]) == 2]) for doc in docs], letters
    )


def test_job_matches_reference_sql(spark, small_dir, tmp_path):
    vocab = [f"w{i}" for i in range(50)]
    boundary_texts = [
        " ".join(words)
        for words in (
            vocab,
            vocab[1:],
            vocab[:39] + vocab[:21],
            vocab[:38] + vocab[:22],
        )
    ]
    texts = [
        *generate_mixed_texts(),
        *boundary_texts,
        "A" + "😀" * 19,
        "A" + "😀" * 18,
        "É" * 9,
        *"#$%&*|<",
    ]
    documents = [
        (doc_id, text, None, ["web", "", None, "Web"][doc_id % 4])
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        (doc_id, [0, 1, None][doc_id % 3], [1, 0, 0, None][doc_id % 4])
        for doc_id in range(0, 200, 2)
    ]
    for data_dir in (small_dir, write_corpus(tmp_path, documents, labels)):
        assert_matches_sql(
            filter_interactions(spark, data_dir),
            get_reference_sql(filter_interactions),
            data_dir,
        )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = generate_edge_case_documents(spark, Random(0))
    labels_df = create_df(
        spark,
        [(1, 1, 0), (1, 1, 0), (2, 0, 1), (2, 0, 0), (None, 1, 1), (6, None, 1)],
        LABELS_SCHEMA,
    )
    rows = docs_df.select(
        "doc_id", coalesce(make_valid_utf8("text"), lit("")), "source"
    ).collect()

    def get_failed_rules(doc_id, text):
        words = text.split()
        rules = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= char <= "Z" for char in text) > 5 * len(text),
            "E": any(
                other_text == text
                and None not in (other_id, doc_id)
                and other_id < doc_id
                for other_id, other_text, _ in rows
            ),
        }
        return "".join(letter for letter, fails in rules.items() if fails)

    evaluated_docs = [
        (source or "", get_failed_rules(doc_id, text), [doc_id == 1, doc_id in (2, 6)])
        for doc_id, text, source in rows
    ]
    audit_df = audit_cleaning_rules(docs_df, labels_df)
    empty_df = audit_cleaning_rules(docs_df.limit(0), labels_df.limit(0))
    assert bag(audit_df) == apply_filter_permutations(evaluated_docs, "ABCDE")
    assert empty_df.dtypes == audit_df.dtypes and not empty_df.collect()


def test_checks_last_character_of_very_long_text(spark):
    docs_df = create_df(
        spark, [(1, "word " * 900_000 + "|")], "doc_id long, text string, source string"
    )
    audit_df = audit_cleaning_rules(docs_df, create_df(spark, [], LABELS_SCHEMA))
    assert audit_df.filter("filter_order = 'DABCE' AND step = 1").first().removed == 1
