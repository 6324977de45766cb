"""Tests that streaming results across micro-batches and restarts match batch SQL over the full input."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from ledgerlens.plans.roster.changes import keyed_changes_stream
from ledgerlens.plans.stock.inventory import (
    stock_allocation_stream,
    stock_balance_stream,
)
from ledgerlens.plans.traffic.rate_limits import (
    fixed_window_limit_stream,
    sliding_window_limit_stream,
)
from ledgerlens.sources.store import Store
from tests.support import bag, stored_rows_read, write_in_parts, write_tables

NOON = datetime(2025, 7, 1, 12)

STREAMED_TABLES = {
    "monthly_revenue_stream": "shop_order_items",
    "product_scores_stream": "shop_order_items",
    "stock_balance_stream": "stock_ops",
    "stock_allocation_stream": "stock_ops",
    "roster_replica_stream": "roster_audit",
    "keyed_changes_stream": "roster_changes",
    "fixed_window_limit_stream": "api_requests",
    "sliding_window_limit_stream": "api_requests",
}
LIMITERS = [fixed_window_limit_stream, sliding_window_limit_stream]


def make_request(request_id, offset_seconds, user="ann", delay=0):
    return (
        request_id,
        user,
        NOON + timedelta(seconds=offset_seconds),
        NOON + timedelta(seconds=offset_seconds + delay),
    )


def test_stream_fails_when_checkpoint_is_lost(spark, odd_dir, output):
    with Store(spark, output).commit(batch_id=7):
        pass
    with pytest.raises(StreamingQueryException, match="checkpoint is only at 0"):
        stock_balance_stream(spark, odd_dir, output)


def test_retried_transfers_are_deduplicated(spark, tables, output):
    first, second = (
        (op_id, "TRANSFER", 9, "Main", "Side", 5, None, NOON) for op_id in (1, 2)
    )
    data_dir = write_in_parts(
        tables(), "stock_ops", [second, second, first, second, first], parts=3
    )
    totals_df = stock_balance_stream(spark, data_dir, output, files_per_batch=1)
    assert bag(totals_df) == bag([(9, "Main", 0, 10, -10), (9, "Side", 10, 0, 10)])
    assert bag(Store(spark, output).read("transfer_history").select("op_id")) == bag(
        [(1,), (2,)]
    )


def test_allocation_stream_preserves_stock_and_outcomes_across_restart(
    spark, tables, output
):
    def make_buy(op_id):
        return op_id, "BUY", 9, None, None, None, "ann", NOON - timedelta(minutes=op_id)

    data_dir = tables(
        stock_ops=[(1, "SET", 9, "Main", None, 2, None, NOON), make_buy(2)]
    )
    stock_allocation_stream(spark, data_dir, output)
    write_tables(
        data_dir,
        stock_ops=[
            make_buy(2),
            make_buy(3),
            make_buy(4),
            (5, "SET", 9, "Main", None, 50, None, NOON),
        ],
    )

    assert bag(stock_allocation_stream(spark, data_dir, output)) == bag(
        [(9, 2, 2, 1, 0)]
    )
    outcomes_df = Store(spark, output).read("outcomes").select("op_id", "outcome")
    assert bag(outcomes_df) == bag([(2, "sold"), (4, "sold"), (3, "out_of_stock")])


def test_late_statements_are_applied_in_sequence_order(spark, tables, output):
    def make_statement(seq, op, row_id):
        return seq, "STUDENT", op, row_id, None, f"name {seq}", None, "ann", NOON

    updates = [make_statement(5, "UPDATE", 1), make_statement(6, "UPDATE", 2)]
    data_dir = tables(roster_rows=[(1, "STUDENT")], roster_changes=updates)
    assert bag(keyed_changes_stream(spark, data_dir, output)) == bag(
        [(1, None, "name 5")]
    )
    write_tables(
        data_dir,
        roster_changes=[make_statement(3, "DELETE", 1), make_statement(4, "INSERT", 2)],
    )
    assert bag(keyed_changes_stream(spark, data_dir, output)) == bag(
        [(2, None, "name 6")]
    )


def test_limiter_buffers_requests_evicts_state_and_evaluates_late_arrivals_once(
    spark, tables, output
):
    def run_limiter(**options):
        verdicts_df = sliding_window_limit_stream(
            spark, data_dir, output, quota=1, **options
        )
        return [row.verdict for row in sorted(verdicts_df.collect())]

    data_dir = tables(
        api_requests=[make_request(1, 0), make_request(2, 0), make_request(3, 3600)]
    )
    assert run_limiter(more_to_come=True) == ["allowed", "denied"]
    store = Store(spark, output)
    assert (store.read("quota").count(), store.read("waiting").count()) == (0, 1)

    write_tables(
        data_dir,
        api_requests=[
            make_request(1, 0),
            make_request(4, 5),
            make_request(5, 60),
            make_request(6, 90, delay=601),
        ],
    )
    assert run_limiter() == [
        "allowed",
        "denied",
        "allowed",
        "denied",
        "allowed",
        "late",
    ]


@pytest.mark.parametrize("job", LIMITERS)
def test_on_time_requests_use_remaining_quota_after_final_flush(
    spark, tables, output, job
):
    data_dir = tables(api_requests=[make_request(1, 5), make_request(2, 6)])
    job(spark, data_dir, output)
    write_tables(
        data_dir,
        api_requests=[
            make_request(3, 1, delay=9),
            make_request(4, 2, delay=9),
            make_request(5, 5, "bob", delay=2),
        ],
    )
    verdicts = [row.verdict for row in sorted(job(spark, data_dir, output).collect())]
    assert verdicts == ["allowed", "allowed", "allowed", "denied", "allowed"]


@pytest.mark.parametrize("job", LIMITERS)
def test_late_and_duplicate_requests_scan_only_matching_hours_of_verdicts(
    spark, tables, output, job
):
    requests = [
        make_request(10 * hour + i, 3600 * hour + 100 + i)
        for hour in range(20)
        for i in range(3)
    ]
    data_dir = tables(api_requests=requests)
    job(spark, data_dir, output)
    write_tables(
        data_dir, api_requests=[make_request(900, 3600 * 4 + 105), requests[30]]
    )
    with stored_rows_read(output) as rows_read:
        verdicts_df = job(spark, data_dir, output)
    assert rows_read["verdicts"] == 6
    assert bag(verdicts_df.select("verdict")) == {("allowed",): 60, ("denied",): 1}


def test_late_arrivals_respect_quota_used_across_hour_boundaries(spark, tables, output):
    data_dir = tables(
        api_requests=[
            make_request(1, 3601),
            make_request(2, 7199),
            make_request(3, 20_000),
        ]
    )
    sliding_window_limit_stream(spark, data_dir, output, quota=1)
    write_tables(
        data_dir,
        api_requests=[
            make_request(4, 3595),
            make_request(5, 7205),
            make_request(6, 7209),
        ],
    )
    verdicts = [
        row.verdict
        for row in sorted(
            sliding_window_limit_stream(spark, data_dir, output, quota=1).collect()
        )
    ]
    assert verdicts[3:] == ["denied", "denied", "allowed"]
