import math
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerlens.llm.jobs import source_mix
from ledgerlens.llm.mixing import (
    create_weights_table,
    mix_sources,
    poisson_quantiles,
    compute_sampling_rates,
)
from tests.llm.corpora import create_df, generate_mixed_texts, write_corpus
from tests.support import bag

SCHEMA = "doc_id long, text string, source string"


def sources(**sizes):
    names = [name for name, size in sizes.items() for _ in range(size)]
    return [(doc_id, "nine byte", name) for doc_id, name in enumerate(names)]


def reference_quantile(uniform, rate):
    count, pmf = 0, math.exp(-rate)
    while (uniform := uniform - pmf) >= 0:
        count += 1
        pmf *= rate / count
    return count


def reference_xxhash64(*values):
    """Reimplement Spark's ``xxhash64``: each value's hash seeds the next, and nulls are skipped."""
    hash_value = 42
    for value in values:
        hash_value = hash_value if value is None else xxh64_intdigest(value, hash_value)
    return hash_value


def test_job_matches_row_by_row_sampling(spark, tmp_path):
    texts = [*generate_mixed_texts(), "very long " * 300_000]
    docs = [
        (doc_id, text, None, ["web", "web", "books", None][doc_id % 4])
        for doc_id, text in enumerate(texts)
    ]
    source_bytes, expected = Counter(), []
    for _, text, _, source in docs:
        source_bytes[source] += len((text or "").encode()) + 1
    for doc_id, text, _, source in docs:
        rate = (
            source_bytes.total()
            / math.sqrt(source_bytes[source])
            / sum(map(math.sqrt, source_bytes.values()))
        )
        row_hash = reference_xxhash64(
            bytes(4),
            doc_id.to_bytes(8, "little"),
            source and source.encode(),
            (text or "").encode(),
        )
        for copy in range(reference_quantile((row_hash >> 11) / 2**53, rate)):
            expected.append(
                (
                    reference_xxhash64(
                        row_hash.to_bytes(8, "little"), copy.to_bytes(8, "little")
                    )
                    >> 1,
                    doc_id,
                    text,
                )
            )
    mixed_df = source_mix(spark, write_corpus(tmp_path, docs))
    assert mixed_df.select("shuffle_key", "doc_id", "text").collect() == sorted(
        expected
    )


@pytest.mark.parametrize("rate", [1e-9, 0.3, 1.0, 7.5, 300.0])
def test_poisson_quantiles_match_reference(rate):
    uniforms = np.random.default_rng(0).random(500)
    assert poisson_quantiles(uniforms, rate).tolist() == [
        reference_quantile(uniform, rate) for uniform in uniforms
    ]


def test_poisson_quantiles_preserve_mean_and_variance_when_pmf_underflows():
    counts = poisson_quantiles(np.linspace(0, 1, 20_001)[1:-1], 1e6)
    assert (counts.mean(), counts.var()) == pytest.approx((1e6, 1e6), rel=2e-3)


def test_computes_sampling_rates_from_source_sizes_and_weights(spark):
    docs = create_df(
        spark, [(1, "x" * 89, "web"), (2, None, None), (3, "éééé", "unlisted")], SCHEMA
    )
    rates_df = compute_sampling_rates(
        docs, create_weights_table(spark, {"web": 9, None: 1, "absent": 5}), epochs=2
    )
    assert bag(rates_df) == bag(
        [("web", 90, 0.9, 2.0), (None, 1, 0.1, 20.0), ("unlisted", 9, 0.0, 0.0)]
    )


def test_temperature_flattens_source_distribution(spark):
    rates_df = compute_sampling_rates(
        create_df(spark, sources(web=90, books=10), SCHEMA), temperature=2
    )
    assert bag(rates_df.select("source", "target_share")) == bag(
        [("web", 0.75), ("books", 0.25)]
    )


def test_mix_matches_target_weights_in_deterministic_order(spark):
    rows = sources(web=3000, books=500, tiny=2, unlisted=498)
    weights = {"web": 0.4, "books": 0.4, "tiny": 0.2}
    docs = create_df(spark, rows, SCHEMA)
    rates_df = compute_sampling_rates(docs, create_weights_table(spark, weights))
    mixed_rows = mix_sources(docs, rates_df).collect()

    for half in (mixed_rows[:2000], mixed_rows[2000:]):
        shares = {
            name: count / len(half)
            for name, count in Counter(row.source for row in half).items()
        }
        assert shares == pytest.approx(weights, abs=0.04)
    assert len(mixed_rows) == pytest.approx(len(rows), rel=0.05)
    assert mixed_rows == sorted(mixed_rows, key=lambda row: row.shuffle_key)
    copy_counts = {(row.doc_id, row.n_copies) for row in mixed_rows}
    assert bag((row.doc_id, row.copy) for row in mixed_rows) == bag(
        (doc_id, copy) for doc_id, n in copy_counts for copy in range(n)
    )
    assert (
        mix_sources(
            create_df(spark, rows[::-1], SCHEMA, partitions=5), rates_df
        ).collect()
        == mixed_rows
    )
    assert mix_sources(docs, rates_df, seed=1).collect() != mixed_rows


@pytest.mark.parametrize("weight", [-1, math.nan, math.inf])
def test_rejects_negative_or_non_finite_weight(spark, weight):
    with pytest.raises(ValueError):
        create_weights_table(spark, {"web": weight})
