"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from ledgerlens.functions.numbers import floor_divide
from ledgerlens.session import task_count
from ledgerlens.sources.scratch import new_scratch_path, shuffles_released

# Row limit for broadcasting a narrow table. Larger tables use a shuffle join.
MAX_BROADCAST_ROWS = 500_000


def sanitized_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced by U+FFFD and null replaced by an empty string."""
    return coalesce(make_valid_utf8("text"), lit(""))


def text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def digest(value: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 hash, used as a compact text key in narrow tables."""
    return unhex(substring(sha2(value, 256), 1, 32))


def row_digest() -> Column:
    """Return a digest of ``doc_id`` and ``text``, shared only by duplicate rows."""
    return digest(
        concat(concat_ws("", "doc_id", lit(":")).cast("binary"), text_bytes())
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it differs from every lowercased column name in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns.

    The struct is passed through ``explode`` so that a downstream filter doesn't evaluate it a second time.
    """
    temp_name = unique_column_name(df, "_fields")
    return _flatten_struct(
        df.withColumn(temp_name, explode(array(struct_col))), temp_name
    )


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``key`` to the first column of ``lookup_df`` with null-safe equality and add its remaining columns."""
    temp_name = unique_column_name(df, "_fields")
    lookup_key, *value_cols = lookup_df.columns
    packed_df = lookup_df.select(struct(lookup_key, *value_cols).alias(temp_name))
    return _flatten_struct(
        df.join(packed_df, key.eqNullSafe(col(temp_name)[lookup_key]), how),
        temp_name,
        skip=1,
    )


def filter_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose ``key`` is in the single-column ``keys_df``, or exclude them with ``left_anti``.

    A small key set is broadcast to avoid shuffling ``df``.
    """
    temp_name = unique_column_name(df, "_key")
    return df.join(
        broadcast_if_small(keys_df.toDF(temp_name)), key == col(temp_name), how
    )


def broadcast_if_small(df: DataFrame, *array_cols: str) -> DataFrame:
    """Broadcast a narrow table if it passes ``is_small``, to avoid shuffling the text side of a join."""
    return broadcast(df) if is_small(df, *array_cols) else df


def is_small(df: DataFrame, *array_cols: str) -> bool:
    """Return whether the row count plus the element count of ``array_cols`` is within the broadcast limit."""
    row_size = sum((coalesce(array_size(name), lit(0)) for name in array_cols), lit(1))
    return (df.agg(F.sum(row_size)).first()[0] or 0) <= MAX_BROADCAST_ROWS


def bounded_sample(df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample ``size`` distinct rows by hash, or all if there are fewer. Duplicates don't affect the sample.

    Only distinct hashes are sorted. A prefilter reduces them to about twice the sample size, and is
    skipped if it happens to leave too few.
    """
    row_hash = uniform(xxhash64(lit(seed), *df.columns))
    hashes_df = materialize(df.select(row_hash.alias("draw")).distinct())
    prefiltered_df = hashes_df.filter(col("draw") * hashes_df.count() < 2 * size)
    candidates_df = prefiltered_df if prefiltered_df.count() >= size else hashes_df
    threshold = candidates_df.orderBy("draw").limit(size).agg(F.max("draw")).first()[0]
    return df.filter(row_hash <= threshold).distinct()


def uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a number in [0, 1)."""
    return shiftrightunsigned(hash_col, 11) / float(1 << 53)


def repartition_by_key_range(df: DataFrame, key: str) -> DataFrame:
    """Repartition into equal-width, ascending ranges of a uniform 63-bit key, without a sampling pass."""
    num_partitions = task_count(df.sparkSession)
    return df.repartitionById(
        num_partitions, _partition_id_for_key(col(key), num_partitions).cast("int")
    )


def partition_lower_bounds(
    spark: SparkSession, min_key: Column, max_key: Column
) -> Column:
    """Return the first key of ``[min_key, max_key]`` in each ``repartition_by_key_range`` partition it overlaps."""
    num_partitions = task_count(spark)

    def get_lower_bound(partition_id: Column) -> Column:
        return greatest(
            min_key,
            shiftleft(
                floor_divide(
                    shiftleft(partition_id, 31) + (num_partitions - 1), num_partitions
                ),
                32,
            ),
        )

    return transform(
        sequence(
            _partition_id_for_key(min_key, num_partitions),
            _partition_id_for_key(max_key, num_partitions),
        ),
        get_lower_bound,
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to shared scratch storage as zstd Parquet and reading it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    with shuffles_released(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def _partition_id_for_key(key: Column, num_partitions: int) -> Column:
    return shiftright(shiftright(key, 32) * num_partitions, 31)


def _flatten_struct(df: DataFrame, name: str, skip: int = 0) -> DataFrame:
    fields = df.schema[name].dataType.names[skip:]
    return df.withColumns({field: col(name)[field] for field in fields}).drop(name)
