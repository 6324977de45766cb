from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm.jaccard import TILE_SHINGLES, JaccardJoin
from ledgerlens.llm.jobs import jaccard_groups
from ledgerlens.llm.set_tiles import Sets, generate_candidates, connecting_pairs
from ledgerlens.plans import get_reference_sql
from tests.llm.corpora import create_df, generate_mixed_texts, generate_prose
from tests.support import assert_matches_sql, bag


def reference_shingles(text, length):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    )


def compare_all_pairs(texts, length, percent):
    """Compute the expected rows of ``groups``, ``classes`` and ``pairs`` by brute force."""
    sets = [reference_shingles(text, length) for text in texts]
    classes = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    groups, pairs = list(classes), []
    for left, right in combinations(sorted(set(classes)), 2):
        intersection_size = len(sets[left] & sets[right])
        union_size = len(sets[left] | sets[right])
        if intersection_size and 100 * intersection_size >= percent * union_size:
            pairs.append((left, right, intersection_size, union_size))
            low, high = sorted([groups[left], groups[right]])
            groups = [low if group == high else group for group in groups]
    ids = range(len(texts))
    sizes = list(map(len, sets))
    return bag(zip(ids, sizes, groups)), bag(zip(ids, sizes, classes)), bag(pairs)


def generate_near_duplicate_texts(rng, count):
    """Generate clusters of texts by random edits, so that many pairs fall near the similarity threshold."""
    footer = generate_prose(rng, 30).split()
    texts = [
        generate_prose(rng, size).split() + footer * (size % 2)
        for size in (3, 12, 41, 60, 121, 200)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        position = rng.choice([len(words), rng.randrange(len(words))])
        words[position : position + rng.randint(0, 2)] = generate_prose(
            rng, rng.randint(1, 12)
        ).split()
        texts.append(words)
    return rng.sample([" ".join(words) for words in texts], count)


def to_shingle_sets(arrays):
    return Sets.of(
        pa.array(
            [
                {"label": label, "shingles": np.sort(hashes)}
                for label, hashes in enumerate(arrays)
            ]
        )
    )


@pytest.mark.parametrize("folder", ["corpus_dir", "small_dir"])
def test_job_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        jaccard_groups(spark, data_dir), get_reference_sql(jaccard_groups), data_dir
    )


@pytest.mark.parametrize(
    ("length", "percent", "tile_shingles"),
    [(5, 80, 400), (2, 45, TILE_SHINGLES), (1, 100, 1)],
)
def test_groups_classes_and_pairs_match_brute_force(
    spark, length, percent, tile_shingles
):
    texts = generate_near_duplicate_texts(Random(length), 300) + generate_mixed_texts()
    join = JaccardJoin(
        create_df(spark, enumerate(texts)), length, percent, tile_shingles
    )
    assert (
        bag(join.groups()),
        bag(join.classes()),
        bag(join.pairs()),
    ) == compare_all_pairs(texts, length, percent)


def test_link_counts_match_brute_force(spark):
    docs = list(
        enumerate(
            generate_near_duplicate_texts(Random(0), 200) + generate_mixed_texts()
        )
    )
    docs += [*docs[:20], (None, docs[0][1]), (None, None)]
    sets = [reference_shingles(text, 5) for _, text in docs]
    link_counts = [
        (
            sum(100 * len(left & right) >= 80 * len(left | right) for right in sets) - 1
            if left
            else 0
        )
        for left in sets
    ]
    counts_df = JaccardJoin(create_df(spark, docs), tile_shingles=400).link_counts()
    assert bag(counts_df) == bag(
        (doc_id, len(shingles), count)
        for (doc_id, _), shingles, count in zip(docs, sets, link_counts)
    )
    assert not JaccardJoin(create_df(spark, [])).link_counts().collect()


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_sequential_text(start, num_shingles):
        return " ".join(map(str, range(start, start + num_shingles + 4)))

    texts = [
        make_sequential_text(0, 200_000),
        make_sequential_text(0, 250_000),
        make_sequential_text(50_001, 199_999),
        None,
        " ",
        "A b",
        "a\tB",
    ]
    groups_df = JaccardJoin(
        create_df(spark, [*enumerate(texts), (None, "a b"), (None, "c")])
    ).groups()
    expected_long = [(0, 200_000, 0), (1, 250_000, 0), (2, 199_999, 2)]
    expected_short = [(3, 0, 3), (4, 0, 4), (5, 1, 5), (6, 1, 5)]
    assert bag(groups_df) == bag(
        [*expected_long, *expected_short, (None, 1, 5), (None, 1, None)]
    )


def test_visit_count_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    rng = Random(0)
    visit_counts = []
    original_compared = JaccardJoin._compared
    base = generate_prose(rng, 200).split()
    texts = [
        " ".join([*base[: (position := i % 200)], str(i), *base[position:]])
        for i in range(3000)
    ]

    def record_visit_count(join, labels, visits, *args):
        visit_counts.append(visits.count())
        return original_compared(join, labels, visits, *args)

    monkeypatch.setattr(JaccardJoin, "_compared", record_visit_count)
    groups_df = JaccardJoin(
        create_df(spark, enumerate(texts)), tile_shingles=4000
    ).groups()
    assert (
        bag(groups_df.select("component_id")) == {(0,): 3000}
        and sum(visit_counts) <= 2 * 3000
    )


def test_bitmap_filter_keeps_similar_pairs_and_prunes_dissimilar_pairs():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 400)
    windows = to_shingle_sets([hashes[start : start + 180] for start in range(200)])
    for probe_index, candidates in generate_candidates(windows, windows, 80):
        assert {*range(max(probe_index - 20, 0), min(probe_index + 21, 200))} <= {
            *candidates
        }
        assert abs(candidates - probe_index).max() <= 30


def test_tile_emits_spanning_tree_instead_of_all_pairs():
    copies = [np.arange(100)] * 50
    assert (
        len(
            list(connecting_pairs(to_shingle_sets(copies), to_shingle_sets(copies), 80))
        )
        == 49
    )
