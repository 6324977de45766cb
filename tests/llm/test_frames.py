"""Tests for bounded sampling. All text is synthetic."""

import pytest
from pyspark.sql.functions import col, format_string, when

from ledgerlens.llm.frames import bounded_sample


def generate_texts_with_duplicates(spark, num_unique, num_duplicates):
    text = when(col("id") < num_unique, format_string("text %d", "id")).otherwise(
        "much copied"
    )
    return spark.range(num_unique + num_duplicates).select(text.alias("text"))


@pytest.mark.parametrize("size", [1_000, 5_000])
def test_duplicates_do_not_affect_sample(spark, size):
    sample = bounded_sample(
        generate_texts_with_duplicates(spark, 4_000, 100_000), size
    ).collect()
    assert len(sample) == min(size, 4_001)
    assert sorted(sample) == sorted(
        bounded_sample(generate_texts_with_duplicates(spark, 4_000, 1), size).collect()
    )


def test_small_sample_has_requested_size_regardless_of_seed(spark):
    texts_df = generate_texts_with_duplicates(spark, 50, 0)
    assert [bounded_sample(texts_df, 1, seed).count() for seed in range(8)] == [1] * 8


def test_empty_input_returns_empty_sample(spark):
    assert bounded_sample(generate_texts_with_duplicates(spark, 0, 0), 5).isEmpty()
