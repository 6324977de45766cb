"""Mix data sources to target weights using Poisson resampling.

A source's sampling rate is its target volume divided by its actual volume. The number of copies of
each document is Poisson-distributed with that mean. Counts come from inverse transform sampling on
a hash of the document, so they are deterministic across runs, task retries and partitionings.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ledgerlens.llm.arrays import is_run_start
from ledgerlens.llm.frames import (
    broadcast_if_small,
    repartition_by_key_range,
    join_lookup,
    materialize,
    text_bytes,
    uniform,
    unique_column_name,
)
from ledgerlens.llm.tasks import apply_batch_udf
from ledgerlens.session import task_count

# Copies are generated in blocks of this size, so heavily upsampled documents can be spread across tasks.
COPIES_PER_BLOCK = 64


def create_weights_table(
    spark: SparkSession, weights: Mapping[str | None, float]
) -> DataFrame:
    """Create a DataFrame of ``source`` and ``weight`` from a mapping. Weights do not need to sum to 1."""
    if not all(math.isfinite(weight) and weight >= 0 for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    rows = [(source, float(weight)) for source, weight in weights.items()]
    return spark.createDataFrame(rows, "source string, weight double")


def compute_sampling_rates(
    docs: DataFrame,
    weights: DataFrame | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute each source's ``volume``, ``target_share`` of the mix, and the sampling ``rate`` to reach that share.

    Volume is the UTF-8 byte count plus one terminator per document. The target total is ``epochs`` times
    the input volume. If ``weights`` is omitted, each source is weighted by ``volume ** (1 / temperature)``.
    Otherwise, unlisted sources get zero weight, and the weight of sources with no documents is
    redistributed proportionally. Null is treated as a regular source.
    """
    if temperature <= 0 or epochs < 0:
        raise ValueError(
            "the temperature must be positive, and the epochs not negative"
        )
    sources_df = docs.groupBy("source").agg(
        F.sum(octet_length(text_bytes()) + 1).alias("volume")
    )
    if weights is None:
        sources_df = sources_df.withColumn("weight", F.pow("volume", 1 / temperature))
    else:
        sources_df = join_lookup(
            sources_df,
            col("source"),
            weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        )
    sources_df = materialize(sources_df)
    total_volume, total_weight = sources_df.agg(
        F.sum("volume"), F.sum("weight")
    ).first()
    target_share = coalesce(
        col("weight").cast("double") / float(total_weight or 1), lit(0.0)
    )
    rate = target_share * (epochs * (total_volume or 0)) / col("volume")
    return sources_df.select(
        "source", "volume", target_share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample each document at its source's rate and globally shuffle the copies.

    Adds ``rate``, the document's ``n_copies``, a zero-based ``copy`` index and ``shuffle_key``. The output
    is sorted by ``shuffle_key`` within and across partitions. Documents that are sampled zero times, or
    whose source has no rate, are dropped. Rows with the same ``doc_id``, ``source`` and ``text`` are
    sampled identically.

    Null text is treated as empty, and a null id or source as a regular value. Existing columns with the
    output names are overwritten, all others pass through, and empty input returns an empty DataFrame.
    """
    doc_hash = xxhash64(lit(seed), "doc_id", "source", text_bytes())
    rates = rates.filter(col("rate") > 0).select("source", "rate")
    with_rates_df = join_lookup(docs, col("source"), broadcast_if_small(rates), "inner")
    with_counts_df = with_rates_df.withColumn("shuffle_key", doc_hash).withColumn(
        "n_copies", _sample_poisson("shuffle_key", "rate")
    )

    first_copy_col = unique_column_name(with_counts_df, "_first_copy")
    last_copy = col("n_copies") - 1
    blocks_df = with_counts_df.withColumn(
        first_copy_col,
        explode(
            when(last_copy >= 0, sequence(lit(0), last_copy, lit(COPIES_PER_BLOCK)))
        ),
    )
    if not rates.filter(col("rate") > COPIES_PER_BLOCK).isEmpty():
        blocks_df = blocks_df.repartition(
            task_count(docs.sparkSession), "shuffle_key", first_copy_col
        )
    copy_indices = sequence(
        first_copy_col, least(col(first_copy_col) + (COPIES_PER_BLOCK - 1), last_copy)
    )
    copies_df = blocks_df.withColumn("copy", explode(copy_indices)).drop(first_copy_col)
    keyed_df = copies_df.withColumn(
        "shuffle_key", shiftrightunsigned(xxhash64("shuffle_key", "copy"), 1)
    )
    return repartition_by_key_range(keyed_df, "shuffle_key").sortWithinPartitions(
        "shuffle_key"
    )


def poisson_quantiles(uniforms: np.ndarray, rate: float) -> np.ndarray:
    """Return the smallest count at which the Poisson CDF exceeds each value in [0, 1).

    The PMF is computed in log space around the mean, because ``exp(-rate)`` underflows for large
    rates. The tail mass beyond ten standard deviations is negligible at double precision.
    """
    half_width = 10 * math.sqrt(rate) + 25
    counts = np.arange(max(0, int(rate - half_width)), int(rate + half_width) + 1)
    log_mass = np.cumsum(math.log(rate) - np.log(np.maximum(counts, 1)))
    cumulative_mass = np.cumsum(np.exp(log_mass - log_mass.max()))
    return counts[
        np.searchsorted(cumulative_mass / cumulative_mass[-1], uniforms, "right")
    ]


def _sample_poisson(hash_col: str, rate_col: str) -> Column:
    def sample_counts(uniforms: pa.Array, rates: pa.Array) -> list[np.ndarray]:
        uniforms = uniforms.to_numpy()
        rates = rates.to_numpy()
        counts = np.empty(len(rates), np.int64)
        sort_order = np.argsort(rates)
        for row_indices in np.split(
            sort_order, np.flatnonzero(is_run_start(rates[sort_order]))[1:]
        ):
            counts[row_indices] = poisson_quantiles(
                uniforms[row_indices], rates[row_indices[0]]
            )
        return [counts]

    return apply_batch_udf(
        sample_counts, "count long", uniform(col(hash_col)), col(rate_col)
    )["count"]
