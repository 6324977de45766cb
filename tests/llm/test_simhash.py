import re
from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.jobs import near_duplicates
from ledgerlens.llm.pigeonhole import (
    SearchPlan,
    allocate_thresholds,
    bit_matrix,
    block_histograms,
    choose_partition_count,
    group_correlated_bits,
)
from ledgerlens.llm.simhash import drop_near_duplicates, find_hamming_edges
from ledgerlens.sources.scratch import materialize
from tests.llm.corpora import collect_sorted_by_id, create_df, generate_prose
from tests.support import bag


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(edges):
    components = {}
    for left, right in edges:
        if components.setdefault(left, {left}) is not components.setdefault(
            right, {right}
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


def find_pairs_within_hamming_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def generate_clustered_fingerprints():
    """Generate chains with steps near the Hamming threshold, a dense cluster, and values sharing their top 32 bits."""
    rng, fingerprints = Random(0), set()

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(40):
        value = rng.getrandbits(64)
        fingerprints.update(
            value := flip_random_bits(value, rng.randint(3, 5)) for _ in range(8)
        )
    fingerprints.update(flip_random_bits(0, rng.randint(0, 4)) for _ in range(250))
    fingerprints.update(rng.getrandbits(32) | 0xABCDEF12 << 32 for _ in range(200))
    return np.array(sorted(fingerprints), np.uint64).view(np.int64)


def test_job_matches_brute_force(spark, corpus_dir, texts):
    fingerprints = list(map(plain_fingerprint, texts))
    edges = [
        (a, b)
        for a, b in product(range(len(texts)), repeat=2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    expected = (
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for group in find_connected_components(edges)
        for doc_id in group
    )
    assert bag(near_duplicates(spark, corpus_dir)) == bag(expected)


def test_hamming_edges_preserve_components_with_fewer_edges(spark):
    fingerprints = generate_clustered_fingerprints().tolist()
    edges = find_hamming_edges(
        materialize(create_df(spark, zip(fingerprints), "fingerprint long")),
        4,
        tile_size=16,
    ).collect()
    pairs = find_pairs_within_hamming_distance(fingerprints, 4)
    assert find_connected_components(edges) == find_connected_components(pairs)
    assert len(edges) < len(pairs) / 2


@pytest.mark.parametrize(("count", "distance"), [(2, 3), (3, 0), (3, 4), (3, 6)])
@pytest.mark.parametrize("scale", [1, 10**4])
def test_probes_find_all_neighbors_within_hamming_distance(count, distance, scale):
    fingerprints = generate_clustered_fingerprints()[::3]
    bits = bit_matrix(fingerprints).astype(int)
    partitions = group_correlated_bits(bits.T @ bits, len(fingerprints), count)
    plan = SearchPlan.of(
        partitions, distance, scale * block_histograms(fingerprints, partitions)
    )
    index_entries = [
        (bucket, value)
        for buckets, _ in plan.filings(fingerprints)
        for bucket, value in zip(buckets, fingerprints)
    ]
    probes = set()
    for buckets, queries in plan.probes(fingerprints):
        is_occupied = np.isin(buckets, [bucket for bucket, _ in index_entries])
        probes.update(zip(buckets[is_occupied], queries[is_occupied]))
    candidate_pairs = {
        (value, query)
        for bucket, value in index_entries
        for query in fingerprints
        if (bucket, query) in probes
    }
    assert all(
        {pair, pair[::-1]} <= candidate_pairs
        for pair in find_pairs_within_hamming_distance(fingerprints.tolist(), distance)
    )


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((3, 50, 6))
    for row, thresholds in enumerate(allocate_thresholds(costs).T):
        candidates = (
            allocation
            for allocation in product(range(6), repeat=3)
            if sum(allocation) == 5
        )
        assert tuple(thresholds + 1) == min(
            candidates, key=lambda allocation: costs[range(3), row, allocation].sum()
        )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = rng.integers(0, 2, (2000, 64))
    bits[:, ::4] = bits[:, :1] ^ (rng.random((2000, 16)) < 0.1)
    partitions = group_correlated_bits(bits.T @ bits, len(bits), 3)
    assert sorted(sum(partitions, ())) == list(range(64)) and {*range(0, 64, 4)} <= set(
        partitions[0]
    )


def test_partition_count_decreases_for_billions_of_fingerprints():
    assert [
        choose_partition_count(total, 4) for total in (0, 10**8, 3 * 10**10)
    ] == [3, 3, 2]


def test_connected_components_of_chain_and_star_exceeding_in_memory_limit(spark):
    edges = [
        *pairwise(range(150)),
        *((leaf, 999) for leaf in range(500, 560)),
        (-1, -2),
        (-2, -1),
        (777, 777),
    ]
    rows = connected_components(
        create_df(spark, edges, "a long, b long"), links_in_memory=64
    ).collect()
    assert len(rows) == len({node for edge in edges for node in edge})
    assert (
        find_connected_components(rows) == find_connected_components(edges)
        and len({row.component for row in rows}) == 4
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rng = Random(2)
    first, second, third = (generate_prose(rng, 2000) for _ in range(3))
    rows = [
        (5, first),
        (3, f"{first} more"),
        (None, first),
        (7, second),
        (7, second),
        (7, third),
        (8, None),
        (9, " "),
    ]
    assert bag(
        collect_sorted_by_id(drop_near_duplicates(create_df(spark, rows)))
    ) == bag([rows[1], rows[3], rows[5], rows[6]])
