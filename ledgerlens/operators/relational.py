"""Skew-resistant joins, top-N selections and counts."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerlens.session import task_count
from ledgerlens.sources.scratch import fits_one_task

SortOrder = Sequence[Column | str]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_safe_join(
    df: DataFrame,
    agg_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
    row_count: int | None = None,
) -> DataFrame:
    """Join a DataFrame with a potentially skewed join key to an aggregate on that key.

    Adaptive query execution splits a skewed join only if both sides read directly from a shuffle. An
    aggregate is already partitioned by its key and would skip that shuffle, so a rebalance hint forces
    one, unless the ``row_count`` of ``df`` is known to be small.
    """
    return df.join(
        agg_df if fits_one_task(row_count) else agg_df.hint("rebalance"), on, how
    )


def with_salt(
    df: DataFrame, key: str, hash_col: str, bucket_size: int, salt_col: str
) -> DataFrame:
    """Add a salt column that splits each key into buckets of about ``bucket_size`` rows. Smaller keys get 0."""
    bucket_counts = df.groupBy(key).agg(ceil(count("*") / bucket_size).alias("_parts"))
    salt = coalesce(pmod(xxhash64(hash_col), "_parts"), lit(0))
    return (
        skew_safe_join(df, bucket_counts.filter(col("_parts") > 1), key)
        .withColumn(salt_col, salt)
        .drop("_parts")
    )


def split_into_equal_ranges(
    df: DataFrame, column: str, num_ranges: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_ranges`` ascending, equal-width ranges of an integer column."""
    if num_ranges < 1:
        raise ValueError("the rows need at least one range")
    min_value, max_value = (
        bound or 0 for bound in df.agg(F.min(column), F.max(column)).first()
    )
    upper_bounds = [
        min_value + (max_value - min_value) * i // num_ranges
        for i in range(1, num_ranges + 1)
    ]
    lower_filters = [lit(True), *(col(column) > bound for bound in upper_bounds)]
    return [
        df.filter(condition & (col(column) <= bound))
        for condition, bound in zip(lower_filters, upper_bounds)
    ]


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with a matching key in ``right``, treating null keys as equal."""
    return _null_safe_join(left, right, keys, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``, treating null keys as equal."""
    return _null_safe_join(left, right, keys, "left_anti")


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into ``target`` by key, replacing matched rows and inserting new ones. Nothing is deleted."""
    return null_safe_anti_join(target, updates, keys).unionByName(updates)


def top_n(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows with a 1-based rank in ``place``. Ranking runs after the limit."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows per key with a 1-based rank in ``place``.

    Spark also applies a small limit before the shuffle, so a hot key shuffles only ``n`` rows per task.
    A larger limit is first applied to salted buckets of each key, which has the same effect.
    """

    def limit_per_partition(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn("place", row_number).filter(col("place") <= n)

    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = limit_per_partition(
            df, *keys, pmod(xxhash64(*df.columns), lit(task_count(spark)))
        )
    return limit_per_partition(df, *keys)


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order``."""
    row = min_by(_values(df, keys), struct(*order))
    return df.groupBy(*keys).agg(row.alias("row")).select(*keys, "row.*")


def last_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order``."""
    row = max_by(_values(df, keys), struct(*order))
    return df.groupBy(*keys).agg(row.alias("row")).select(*keys, "row.*")


def nest(
    parents: DataFrame,
    children: DataFrame,
    keys: list[str],
    array_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Add an array of child rows to each parent, sorted by their first column and empty if there are none.

    ``extra_aggs`` are additional aggregates over the children, computed in the same pass.
    """
    child_array = sort_array(collect_list(_values(children, keys))).alias(array_col)
    aggregated = children.groupBy(*keys).agg(child_array, *extra_aggs)
    return parents.join(aggregated, keys, "left").withColumn(
        array_col, coalesce(array_col, array())
    )


def unnest(
    parents: DataFrame, array_col: str, position_col: str, keep_empty: bool = True
) -> DataFrame:
    """Explode ``array_col`` into one row per element, with a 1-based index in ``position_col``."""
    explode = posexplode_outer if keep_empty else posexplode
    parent_cols = [column for column in parents.columns if column != array_col]
    exploded = parents.select(
        *parent_cols, explode(array_col).alias("_index", "_element")
    )
    return exploded.select(
        *parent_cols, (col("_index") + 1).alias(position_col), "_element.*"
    )


def fetch_by_key(lookup_keys: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return one row per distinct lookup key, with a ``found`` flag and the matching values from ``table``."""
    value_cols = [column for column in table.columns if column != key]
    joined = (
        lookup_keys.select(key)
        .distinct()
        .join(table.withColumn("found", lit(True)), key, "left")
    )
    return joined.select(key, col("found").isNotNull().alias("found"), *value_cols)


def find_orphans(
    children: DataFrame, foreign_key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return the child rows whose non-null foreign key has no matching parent."""
    parent_keys = parents.select(col(parent_key).alias(foreign_key))
    return children.filter(col(foreign_key).isNotNull()).join(
        parent_keys, foreign_key, "left_anti"
    )


def count_children(
    parents: DataFrame, children: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Add each parent's child row count, defaulting to 0."""
    counts = children.groupBy(key).agg(count("*").alias(count_col))
    return parents.join(counts, key, "left").withColumn(
        count_col, coalesce(count_col, lit(0))
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table, including empty tables."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def parity_majority(df: DataFrame, column: str) -> DataFrame:
    """Report whether even values outnumber odd values as TRUE, FALSE or EQUAL. Nulls are ignored."""
    is_even = col(column) % 2 == 0
    counts = df.agg(
        count_if(is_even).alias("even_count"), count_if(~is_even).alias("odd_count")
    )
    diff = col("even_count") - col("odd_count")
    return counts.withColumn(
        "verdict", when(diff > 0, "TRUE").when(diff < 0, "FALSE").otherwise("EQUAL")
    )


def _values(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(column for column in df.columns if column not in keys))


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select(*(col(key).alias(f"_other_{key}") for key in keys))
    return left.join(
        right_keys, [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys], how
    )
