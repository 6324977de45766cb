from datetime import date, datetime, timedelta
from random import Random
from unittest.mock import patch

import pytest

from ledgerlens.maintenance.daily_stock import read_daily_stock
from ledgerlens.operators import replay
from ledgerlens.plans.stock.inventory import (
    stock_allocation,
    stock_count_merge,
    stock_daily_close,
    stock_ledger_replay,
    stock_on_date,
    stock_transfers,
)
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import read_table
from tests import models, odd_tables
from tests.support import bag, records, stopped_at_commit


def commands(*rows, first_id=1):
    """Build stock operations for product 9, one minute apart, from (op, warehouse, to_warehouse, quantity) tuples."""
    return [
        (
            op_id,
            op,
            9,
            *values,
            f"buyer {op_id}",
            datetime(2025, 4, 1) + timedelta(minutes=op_id),
        )
        for op_id, (op, *values) in enumerate(rows, first_id)
    ]


BUY = ("BUY", None, None, None)


def make_stock_op(
    op_id, day, op, product_id, warehouse=None, to_warehouse=None, quantity=None
):
    return (
        op_id,
        op,
        product_id,
        warehouse,
        to_warehouse,
        quantity,
        None,
        datetime(2025, 4, day),
    )


@pytest.fixture
def run(spark, tables, output):
    """Return a function that runs a maintenance step on the test's store with the given stock operations."""
    return lambda step, ops: step(
        Store(spark, output), read_table(spark, tables(stock_ops=ops), "stock_ops")
    )


def assert_ledger_matches_reference(spark, data_dir, output):
    inventory, failed_ids = models.replay_stock_ledger(records(data_dir, "stock_ops"))
    assert bag(stock_ledger_replay(spark, data_dir, output)) == bag(inventory)
    assert bag(Store(spark, output).read("failed_purchases").select("op_id")) == bag(
        zip(failed_ids)
    )


def test_ledger_matches_reference(spark, data_dir, output):
    assert_ledger_matches_reference(spark, data_dir, output)


def test_ledger_carries_balances_across_slices_without_stock_counts(
    spark, tables, tiny_slices, output
):
    ops = odd_tables.stock_ops(Random(5), ops=("TRANSFER", "BUY", "BUY", "BUY"))
    assert_ledger_matches_reference(spark, tables(stock_ops=ops), output)


def test_hot_product_key_is_replayed_in_single_pass(spark, tables, output):
    restock_ops = [("SET", f"shelf {i:02d}", None, 2400) for i in range(16)]
    data_dir = tables(
        stock_ops=commands(*restock_ops, *[BUY] * 40_000, *restock_ops, *[BUY] * 40_000)
    )
    with patch.object(replay, "walk_keys", wraps=replay.walk_keys) as walk_keys_spy:
        assert_ledger_matches_reference(spark, data_dir, output)
    assert [call.args[0].count() for call in walk_keys_spy.call_args_list] == [34]


def test_transfers_allow_negative_stock_and_skip_incomplete_rows(spark, tables, output):
    data_dir = tables(
        stock_ops=commands(
            ("TRANSFER", "Main", "Side", 5), ("TRANSFER", "Main", None, 1)
        )
        * 2
    )
    assert bag(stock_transfers(spark, data_dir, output)) == bag(
        [(9, "Main", -5), (9, "Side", 5)]
    )
    store = Store(spark, output)
    assert bag(store.read("transfer_history")) == bag(
        [(1, 9, "Main", "Side", 5, datetime(2025, 4, 1, 0, 1))]
    )
    assert bag(store.read("skipped").select("op_id")) == bag([(2,)])


def test_late_and_duplicate_transfers_across_runs_match_single_run(
    spark, tables, output
):
    ops = odd_tables.stock_ops(Random(2), size=120)
    initial_rows = bag(stock_transfers(spark, tables(stock_ops=ops[:70]), output))
    second_batch_dir = tables(stock_ops=ops[50:])
    with stopped_at_commit():
        stock_transfers(spark, second_batch_dir, output)
    assert (
        bag(
            Store(spark, output)
            .read("inventory")
            .select("product_id", "warehouse", "quantity")
        )
        == initial_rows
    )

    assert bag(stock_transfers(spark, second_batch_dir, output)) == bag(
        stock_transfers(spark, tables(stock_ops=ops))
    )
    assert set(bag(Store(spark, output).read("transfer_history")).values()) == {1}


def test_allocation_does_not_oversell_and_resumes_after_restock(spark, tables, output):
    initial_ops = commands(("SET", "Main", None, 2), BUY, BUY, BUY)
    expected = {
        1 + position: outcome
        for position, outcome in enumerate(["sold", "sold", "out_of_stock"], 1)
    }

    def allocate(ops):
        return dict(
            stock_allocation(spark, tables(stock_ops=ops), output)
            .select("op_id", "outcome")
            .collect()
        )

    assert allocate(initial_ops) == expected
    assert allocate(initial_ops + commands(BUY, first_id=5)) == expected | {
        5: "out_of_stock"
    }
    assert allocate(commands(("SET", "Main", None, 4), BUY, first_id=6)) == expected | {
        5: "out_of_stock",
        7: "sold",
    }
    assert Store(spark, output).read("inventory").first().quantity == 3


@pytest.mark.parametrize("repeats", [1, 2])
def test_stock_counts_are_upserted_into_inventory(spark, tables, output, repeats):
    stock_count_merge(
        spark,
        tables(stock_ops=commands(("SET", "A", None, 1), ("SET", "B", None, 2))),
        output,
    )
    batch_dir = tables(
        stock_ops=commands(
            ("SET", "B", None, 7), ("SET", "B", None, 0), ("SET", "b", None, -3)
        )
    )
    merged_df = [stock_count_merge(spark, batch_dir, output) for _ in range(repeats)][
        -1
    ]
    new_key_action = "inserted" if repeats == 1 else "replaced"
    assert bag(merged_df) == bag(
        [(9, "A", 1, "kept"), (9, "B", 0, "replaced"), (9, "b", -3, new_key_action)]
    )


def test_daily_closes_match_reference_after_interruption_and_rerun(
    spark, data_dir, output
):
    with stopped_at_commit(2):
        stock_daily_close(spark, data_dir, output)
    ops = records(data_dir, "stock_ops")
    last_id = Store(spark, output).highest("commands", "op_id")
    assert bag(read_daily_stock(Store(spark, output))) == bag(
        models.compute_daily_closes(op for op in ops if op.op_id <= last_id)
    )

    expected = models.compute_daily_closes(ops)
    assert (
        bag(stock_daily_close(spark, data_dir, output)) == bag(expected)
        and Store(spark, output).version == 3
    )
    as_of_date = expected[len(expected) // 2][2]
    latest_closes = {
        close[:2]: (close[4], close[2]) for close in expected if close[2] <= as_of_date
    }
    assert bag(stock_on_date(spark, output, as_of_date)) == bag(
        key + close for key, close in latest_closes.items()
    )
