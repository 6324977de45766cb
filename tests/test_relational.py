import pytest

from ledgerlens.operators.relational import (
    skew_safe_join,
    nest,
    with_salt,
    top_n_per_key,
    unnest,
    upsert,
)
from ledgerlens.plans.shop.orders import orders_in_period
from ledgerlens.plans.shop.revenue import monthly_category_revenue
from tests.support import bag, physical_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on one hot key, in a session with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    return session.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "hash(id) AS value"
    )


def test_skew_safe_join_splits_skewed_partition_unlike_plain_join(skewed):
    def uses_skew_join(joined_df):
        assert len(joined_df.collect()) == 60_000
        return "skew=true" in physical_plan(joined_df)

    key_counts_df = skewed.groupBy("key").count()
    assert uses_skew_join(skew_safe_join(skewed, key_counts_df, "key"))
    assert not uses_skew_join(skewed.join(key_counts_df, "key", "left"))


def test_top_n_per_key_applies_limit_before_shuffle(skewed):
    pre_shuffle_plan = physical_plan(
        top_n_per_key(skewed, ["key"], ["value"], 3)
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_top_n_per_key_limits_salted_groups_first_for_large_n(skewed):
    top_n_df = top_n_per_key(skewed, ["key"], ["value"], 1500)
    assert physical_plan(top_n_df).count("Exchange hashpartitioning") == 2
    expected_values = sorted(row.value for row in skewed.filter("key = -1").collect())[
        :1500
    ]
    assert bag(top_n_df.filter("key = -1").select("place", "value")) == bag(
        enumerate(expected_values, 1)
    )


def test_with_salt_splits_only_hot_keys(skewed):
    buckets = (
        with_salt(skewed, "key", "value", 1000, "part")
        .groupBy("key", "part")
        .count()
        .collect()
    )
    assert max(bucket["count"] for bucket in buckets) < 1200
    assert {bucket.key for bucket in buckets if bucket.part} == {-1}


def test_upsert_matches_null_keys(spark):
    target_df = spark.createDataFrame([(None, 1), ("a", 1)], "key string, value int")
    updates_df = spark.createDataFrame(
        [(None, 2), ("b", None)], "key string, value int"
    )
    assert bag(upsert(target_df, updates_df, ["key"])) == bag(
        [(None, 2), ("a", 1), ("b", None)]
    )


def test_unnest_reverses_nest_and_optionally_keeps_childless_parents(spark):
    children_df = spark.createDataFrame(
        [(0, 9), (0, 5), (7, 1)], "id bigint, child int"
    )
    nested_df = nest(spark.range(2), children_df, ["id"], "children")
    assert bag(unnest(nested_df, "children", "position")) == bag(
        [(0, 1, 5), (0, 2, 9), (1, None, None)]
    )
    assert unnest(nested_df, "children", "position", keep_empty=False).count() == 2


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    assert "GreaterThanOrEqual(created_at" in physical_plan(
        orders_in_period(spark, small_dir)
    )
    plan = physical_plan(monthly_category_revenue(spark, small_dir))
    assert "struct<order_id:bigint,created_at:timestamp_ntz>" in plan
    assert "struct<product_id:bigint,category_id:bigint>" in plan
