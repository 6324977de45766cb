"""Chronological replay of stock counts, transfers and purchases.

The warehouse that fulfills a purchase depends on every earlier command for that product, so any product
with purchases is replayed sequentially. Consecutive purchases between two stock changes are collapsed
into one *run* and fulfilled in a single step. Products with very many changes are split into slices
that are replayed in parallel.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    when,
)

from ledgerlens.operators import stock
from ledgerlens.operators.relational import skew_safe_join, union_all
from ledgerlens.operators.replay import replay_slices, slice_for_replay
from ledgerlens.operators.stock import (
    BUY,
    COMMAND_ORDER,
    SET,
    STOCK_KEY,
    TRANSFER,
    is_purchase,
)
from ledgerlens.operators.timelines import SLICE, Timelines, prefix_sum
from ledgerlens.sources.scratch import materialize, materialize_with_count

# Synthetic command that carries a warehouse's balance forward to the next slice.
_OPEN = "OPEN"
_COMMAND_COLUMNS = ["op", "warehouse", "to_warehouse", "quantity"]
_WAREHOUSE_TOTALS_SCHEMA = (
    "warehouse string, opening bigint, closing bigint, sold bigint, was_reset boolean"
)


def replay_ledger(commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the final inventory with ``units_sold`` per warehouse, and the out-of-stock purchases."""
    numbered, _ = _number_commands(stock.get_valid_commands(commands))
    purchases = numbered.filter(is_purchase())
    changes = numbered.filter(~is_purchase())
    runs = _runs(numbered)
    purchased_products = purchases.select("product_id").distinct()

    events = materialize(
        union_all(
            [
                skew_safe_join(changes, purchased_products, "product_id", "left_semi"),
                runs,
            ]
        )
    )
    ledgers = slice_for_replay(events, ["product_id"], ["run", "turn"])
    results = replay_slices(
        ledgers,
        inputs=["run", "turn", *_COMMAND_COLUMNS],
        walk=_replay_ledger_slice,
        outputs=f"run bigint, first_failed bigint, {_WAREHOUSE_TOTALS_SCHEMA}",
        next_openings=lambda replayed: _compute_opening_balances(
            replayed, ledgers.last_slice
        ),
    )
    replayed_balances = (
        results.filter(col("warehouse").isNotNull())
        .groupBy(*STOCK_KEY)
        .agg(
            max_by("closing", SLICE).alias("quantity"),
            F.sum("sold").alias("units_sold"),
        )
    )
    unsold_changes = skew_safe_join(
        changes, purchased_products, "product_id", "left_anti"
    )
    unsold_balances = stock.balances(
        stock.counts(unsold_changes), stock.get_distinct_transfers(unsold_changes)
    ).withColumn("units_sold", lit(0))
    failed = purchases.join(results, ["product_id", "run"]).filter(
        col("turn") >= col("first_failed")
    )
    return replayed_balances.unionByName(unsold_balances), failed.select(
        "op_id", "product_id", "buyer", "requested_at"
    )


def compute_daily_balances(
    commands: DataFrame, opening_balances: DataFrame
) -> DataFrame:
    """Return ``opening``, ``closing`` and ``units_sold`` per product and warehouse for each day with activity.

    Commands must be valid, deduplicated and have a ``stock_date``. ``opening_balances`` gives the initial ``quantity``.
    """
    numbered, row_count = _number_commands(
        union_all([commands, opening_balances.withColumn("op", lit(SET))])
    )
    events = union_all([numbered.filter(~is_purchase()), _runs(numbered, "stock_date")])
    ledgers = slice_for_replay(events, ["product_id"], ["run", "turn"], row_count)
    results = replay_slices(
        ledgers,
        inputs=["stock_date", *_COMMAND_COLUMNS],
        walk=_replay_daily_balances,
        outputs=f"stock_date date, {_WAREHOUSE_TOTALS_SCHEMA}",
        next_openings=lambda replayed: _compute_opening_balances(
            replayed.filter(col("stock_date").isNull()), ledgers.last_slice
        ),
    )
    by_day = results.filter(col("stock_date").isNotNull()).groupBy(
        *STOCK_KEY, "stock_date"
    )
    balance_aggs = min_by("opening", SLICE).alias("opening"), max_by(
        "closing", SLICE
    ).alias("closing")
    return by_day.agg(*balance_aggs, F.sum("sold").alias("units_sold"))


def _number_commands(commands: DataFrame) -> tuple[DataFrame, int]:
    """Add per-product counts of preceding stock changes (``run``) and purchases (``turn``). Also return the row count."""
    commands, row_count = materialize_with_count(commands)
    running_counts = {
        "run": prefix_sum((~is_purchase()).cast("int")),
        "turn": prefix_sum(is_purchase().cast("int")),
    }
    timelines = Timelines.of(
        commands, ["product_id"], [*COMMAND_ORDER, "warehouse"], size=row_count
    )
    return materialize(timelines.look_back(**running_counts).rows), row_count


def _runs(numbered: DataFrame, *extra_keys: str) -> DataFrame:
    runs = numbered.filter(is_purchase()).groupBy(
        "product_id", "op", "run", *extra_keys
    )
    return runs.agg(F.min("turn").alias("turn"), count("*").alias("quantity"))


@dataclass
class _WarehouseBalance:
    """Warehouse state within one slice. After a count or sellout, the balance no longer depends on ``opening``."""

    opening: int = 0
    balance: int = 0
    sold: int = 0
    was_reset: bool = False


class _ProductInventory:
    """Warehouse balances for one product.

    ``touched`` holds each warehouse's balance and sales from before its first update since ``touched`` was cleared.
    """

    def __init__(self):
        self.shelves = defaultdict(_WarehouseBalance)
        self.touched = {}
        # Min-heap of warehouse names that may have stock. Empty ones are removed lazily when they reach the top.
        self._stocked = []

    def apply(
        self, op: str, warehouse: str | None, to_warehouse: str | None, quantity: int
    ) -> int:
        """Apply a command and return the number of purchases that could not be fulfilled."""
        if op == BUY:
            return self._sell(quantity)
        if op == TRANSFER:
            self._put(warehouse, self.shelves[warehouse].balance - quantity)
            self._put(to_warehouse, self.shelves[to_warehouse].balance + quantity)
        elif op == SET:
            self._put(warehouse, quantity).was_reset = True
        else:
            self._put(warehouse, quantity).opening = quantity
        return 0

    def totals(self) -> Iterator[tuple]:
        return (
            (name, state.opening, state.balance, state.sold, state.was_reset)
            for name, state in self.shelves.items()
        )

    def _sell(self, demand: int) -> int:
        while demand and self._stocked:
            state = self.shelves[self._stocked[0]]
            if allocated := min(demand, max(state.balance, 0)):
                self._put(self._stocked[0], state.balance - allocated).sold += allocated
                state.was_reset |= not state.balance
                demand -= allocated
            if state.balance <= 0:
                heappop(self._stocked)
        return demand

    def _put(self, warehouse: str, balance: int) -> _WarehouseBalance:
        state = self.shelves[warehouse]
        self.touched.setdefault(warehouse, (state.balance, state.sold))
        if balance > 0 >= state.balance:
            heappush(self._stocked, warehouse)
        state.balance = balance
        return state


def _replay_ledger_slice(commands: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each run that has failed purchases with the ``turn`` of its first failure, then per-warehouse totals."""
    inventory = _ProductInventory()
    for run, turn, *command, quantity in commands:
        if failed_count := inventory.apply(*command, quantity):
            yield run, turn + quantity - failed_count, None, None, None, None, None
    yield from ((None, None, *totals) for totals in inventory.totals())


def _replay_daily_balances(commands: Iterator[tuple]) -> Iterator[tuple]:
    """Yield daily balances for warehouses with activity, then per-warehouse totals. Opening rows have no date."""
    inventory = _ProductInventory()
    for day, day_commands in groupby(commands, itemgetter(0)):
        inventory.touched.clear()
        for _, *command in day_commands:
            inventory.apply(*command)
        for name, (opening, sold_before) in inventory.touched.items() if day else ():
            state = inventory.shelves[name]
            yield day, name, opening, state.balance, state.sold - sold_before, None
    yield from ((None, *totals) for totals in inventory.totals())


def _compute_opening_balances(replayed: DataFrame, last_slice: Column) -> DataFrame:
    """Compute each slice's opening balances: the closing balance at the last reset plus subsequent net changes.

    The running sum propagates a correction to all later slices at once, rather than one slice per iteration.
    Each window partition has at most one row per slice.
    """
    slice_window = Window.partitionBy(*STOCK_KEY).orderBy(SLICE)
    balances = (
        replayed.filter(col("warehouse").isNotNull())
        .withColumn("change", F.sum(col("closing") - col("opening")).over(slice_window))
        .withColumn("base", when(col("was_reset"), col("closing") - col("change")))
        .withColumn(
            "quantity",
            col("change")
            + coalesce(last("base", ignorenulls=True).over(slice_window), lit(0)),
        )
        .withColumn("holds_until", coalesce(lead(SLICE).over(slice_window), last_slice))
        .filter((col("quantity") != 0) & (col(SLICE) < col("holds_until")))
    )
    target_slice = explode(sequence(col(SLICE) + 1, "holds_until")).alias(SLICE)
    return balances.select(*STOCK_KEY, "quantity", lit(_OPEN).alias("op"), target_slice)
