"""Test the basket and recommendation operators' optimizations against adversarial data distributions."""

from itertools import combinations
from random import Random
from unittest.mock import patch

import pytest

from ledgerlens.operators import baskets
from ledgerlens.plans import get_reference_sql
from ledgerlens.plans.shop.baskets import basket_pairs, basket_rules, frequent_baskets
from tests.support import assert_matches_sql, bag


@pytest.fixture
def shop_of(tables):
    """Return a factory that writes shop tables with one user and one order per basket."""

    def write_shop_tables(order_baskets):
        lines = [
            (order_id, product)
            for order_id, basket in enumerate(order_baskets)
            for product in basket
        ]
        return tables(
            shop_orders=[(i, i) for i in range(len(order_baskets))],
            shop_order_items=[(item_id, *line) for item_id, line in enumerate(lines)],
            shop_products=[
                (product_id,) for product_id in range(400) if product_id % 11
            ],
        )

    return write_shop_tables


@pytest.mark.parametrize("seed", range(3))
def test_top_pairs_are_not_limited_to_seed_products(spark, shop_of, monkeypatch, seed):
    monkeypatch.setattr(baskets, "_SEED_PRODUCTS", 2)
    rng = Random(seed)
    common_baskets = [rng.choices(range(100, 120), k=3) for _ in range(10 + 40 * seed)]
    data_dir = shop_of(
        common_baskets
        + [[i, i + 1] for i in range(0, 12, 2) for _ in range(rng.randint(1, 4))]
    )
    assert_matches_sql(
        basket_pairs(spark, data_dir), get_reference_sql(basket_pairs), data_dir
    )


def test_large_order_is_counted_without_enumerating_all_pairs(spark, shop_of):
    data_dir = shop_of([range(100_000), *[[7, 8, 9]] * 4, [1, 2]])
    frequent_pairs = list(combinations([7, 8, 9], 2))

    expected = [(*pair, 5) for pair in frequent_pairs] + [
        (1, 2, 2),
        (0, 1, 1),
        (0, 2, 1),
    ]
    assert [
        tuple(row)[1:]
        for row in sorted(basket_pairs(spark, data_dir, count=6).collect())
    ] == expected
    assert bag(basket_rules(spark, data_dir)) == bag(
        (*rule, 5, 1.0, 1.2) for pair in frequent_pairs for rule in (pair, pair[::-1])
    )
    assert bag(frequent_baskets(spark, data_dir, min_baskets=5)) == bag(
        (itemset, len(itemset), 5) for itemset in [*frequent_pairs, (7, 8, 9)]
    )


def test_pair_counting_scales_linearly_for_large_order_with_shared_products(
    spark, shop_of
):
    def count_joined_rows(size):
        small_baskets = [
            [product, multiplier * size + product]
            for product in range(size)
            for multiplier in (1, 2)
        ]
        with patch.object(
            baskets, "_count_pairs", wraps=baskets._count_pairs
        ) as count_pairs_spy:
            top_pairs_df = basket_pairs(
                spark,
                shop_of([range(size), *small_baskets, [size - 2, size - 1]]),
                count=3,
            )
        assert bag(top_pairs_df) == bag(
            [(1, size - 2, size - 1, 2), (2, 0, 1, 1), (3, 0, 2, 1)]
        )
        return sum(call.args[0].count() for call in count_pairs_spy.call_args_list)

    assert count_joined_rows(3000) < 2.1 * count_joined_rows(1500)


@pytest.mark.parametrize("seed", range(3))
def test_top_pairs_match_sql_when_large_orders_dominate(
    spark, shop_of, tiny_slices, seed
):
    rng = Random(seed)
    large_baskets = [
        rng.choices(range(400), k=rng.randint(5, 60)) for _ in range(4 + 6 * seed)
    ]
    repeated_item_baskets = [
        [product] * 4 + [product + 1000] for product in range(500, 570)
    ]
    data_dir = shop_of(
        large_baskets
        + repeated_item_baskets
        + [rng.sample(range(390, 400), 5) for _ in range(12)]
    )
    assert_matches_sql(
        basket_pairs(spark, data_dir), get_reference_sql(basket_pairs), data_dir
    )


@pytest.mark.parametrize("job", [basket_rules, frequent_baskets])
def test_job_matches_sql_on_large_dense_baskets(spark, shop_of, tiny_slices, job):
    rng = Random(2)
    data_dir = shop_of([rng.sample(range(9), rng.randint(1, 9)) for _ in range(90)])
    assert_matches_sql(job(spark, data_dir), get_reference_sql(job), data_dir)
