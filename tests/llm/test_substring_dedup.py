import os
from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm.arrays import flatten_bytes
from ledgerlens.llm.jobs import repeated_passages
from ledgerlens.llm.substring_dedup import remove_repeated_passages
from ledgerlens.llm.suffix_arrays import (
    build_lcp_array,
    sliding_minimum,
    build_suffix_array,
    concat_with_sentinels,
)
from ledgerlens.sources.store import Store
from tests.llm.corpora import (
    collect_sorted_by_id,
    create_df,
    generate_prose,
    write_corpus,
)
from tests.support import bag


def reference_substring_dedup(texts, window):
    """Yield the removed spans and remaining bytes of each text, using brute-force window counts."""
    texts = [text.encode() for text in texts]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for text in texts:
        is_removed = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            is_removed[start : start + window] |= (
                counts[text[start : start + window]] > 1
            )
        runs = [
            list(offsets)
            for removed, offsets in groupby(range(len(text)), is_removed.__getitem__)
            if removed
        ]
        yield [(run[0], run[-1] + 1) for run in runs], np.frombuffer(text, np.uint8)[
            ~is_removed
        ].tobytes()


def assert_dedup_matches_reference(spark, texts, window, **options):
    rows = collect_sorted_by_id(
        remove_repeated_passages(create_df(spark, enumerate(texts)), window, **options)
    )
    assert [(row.removed_spans, row.kept_bytes) for row in rows] == list(
        reference_substring_dedup(texts, window)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\x00a\xff"), max_size=150).map(bytes), min_size=1
    ),
    st.integers(1, 40),
)
def test_suffix_and_lcp_arrays_match_naive_sort(texts, limit):
    symbols = concat_with_sentinels(*flatten_bytes(pa.array(texts * 2)))
    values = symbols.tolist()
    order = sorted(range(len(values)), key=lambda start: values[start:])
    assert build_suffix_array(symbols).tolist() == order
    lcp = [
        len(os.path.commonprefix([values[a : a + limit], values[b : b + limit]]))
        for a, b in pairwise(order)
    ]
    assert build_lcp_array(symbols, np.array(order), limit).tolist() == [0, *lcp]


@pytest.mark.parametrize("width", [1, 2, 7, 133])
def test_sliding_minimum(width):
    values = np.random.default_rng(0).integers(-99, 99, 300)
    assert sliding_minimum(values, width).tolist() == [
        min(values[i : i + width]) for i in range(301 - width)
    ]


def count_words_in_repeated_ngrams(texts, n):
    """Count the words in each text that are covered by an n-gram occurring more than once in the corpus."""
    tokenized = [text.encode().split() for text in texts]
    ngrams = [
        [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    starts = (
        [start for start, ngram in enumerate(doc_ngrams) if counts[ngram] > 1]
        for doc_ngrams in ngrams
    )
    return [
        len({start + offset for start in doc_starts for offset in range(n)})
        for doc_starts in starts
    ]


def test_job_matches_reference(spark, corpus_dir, texts, output):
    sizes = [len(text.encode()) for text in texts]
    deduped = list(reference_substring_dedup(texts, 400))
    expected = (
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
            spans,
            n_repeated_words,
        )
        for doc_id, (size, (spans, kept_bytes), n_repeated_words) in enumerate(
            zip(sizes, deduped, count_words_in_repeated_ngrams(texts, 51))
        )
    )
    assert bag(repeated_passages(spark, corpus_dir, output=output)) == bag(expected)
    assert [
        row.kept_bytes
        for row in collect_sorted_by_id(Store(spark, output).read("remainders"))
    ] == [kept_bytes for _, kept_bytes in deduped]


def test_reports_repeats_over_fifty_words_even_if_shorter_than_window(spark, tmp_path):
    long = [str(i) for i in range(51)]
    short = [f"w{i}" for i in range(50)]
    texts = [
        f"{marker} {sep.join(words)} {marker}"
        for words in (long, short)
        for marker, sep in [("a", " "), ("b", "\n")]
    ]
    report_df = repeated_passages(
        spark, write_corpus(tmp_path, enumerate([*texts, None]))
    )
    assert [
        (row.n_removed, row.n_repeated_words) for row in collect_sorted_by_id(report_df)
    ] == [(0, 51)] * 2 + [(0, 0)] * 3


def test_duplicate_requires_full_window_within_one_document(spark):
    rng = Random(0)
    full, short, split = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (400, 399, 600)
    )
    texts = [
        f"1{full}2",
        f"3{full}4",
        f"5{short}6",
        f"7{short}8",
        split,
        split[:300],
        split[300:],
    ]
    rows = collect_sorted_by_id(
        remove_repeated_passages(
            create_df(spark, enumerate([*texts, "z" * 400, "y" * 401]), partitions=1)
        )
    )
    assert [row.removed_spans for row in rows] == [
        [(1, 401)],
        [(1, 401)],
        [],
        [],
        [],
        [],
        [],
        [],
        [(0, 401)],
    ]


@pytest.mark.parametrize(("window", "shard_bytes"), [(2, 50), (12, 40)])
def test_finds_duplicates_across_small_shards(spark, window, shard_bytes):
    rng = Random(window)
    texts = ["".join(rng.choices("a\x00é", k=rng.randint(0, 120))) for _ in range(40)]
    assert_dedup_matches_reference(spark, texts, window, shard_bytes=shard_bytes)


def test_removes_heavily_duplicated_passages_and_documents(spark):
    rng = Random(3)
    passage = generate_prose(rng, 60)
    duplicate = generate_prose(rng, 100)
    long = generate_prose(rng, 16_000)
    texts = [
        f"{generate_prose(rng, 25)} {passage} {generate_prose(rng, 25)}"
        for _ in range(150)
    ]
    assert_dedup_matches_reference(
        spark,
        [*texts, *[duplicate] * 100, long, long[30_000:], "ab" * 20_000],
        400,
        shard_bytes=4000,
    )
