"""Inventory per product and warehouse, driven by three commands.

SET records a stock count, TRANSFER moves a quantity and may leave the source balance negative, and BUY
takes one unit from the first warehouse, ordered by name, that has stock. Retries reuse the same ``op_id``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from ledgerlens.functions.numbers import floor_divide
from ledgerlens.operators.relational import last_per_key, skew_safe_join, union_all
from ledgerlens.operators.timelines import Timelines, prefix_sum, number_rows
from ledgerlens.sources.scratch import materialize

SET, TRANSFER, BUY = "SET", "TRANSFER", "BUY"
SOLD, OUT_OF_STOCK = "sold", "out_of_stock"

STOCK_KEY = ["product_id", "warehouse"]
COMMAND_ORDER = ["requested_at", "op_id"]

# Bin size for the range join of purchases to warehouses. Limits the candidate warehouses per purchase.
_UNITS_PER_BLOCK = 32


def is_count() -> Column:
    return (
        (col("op") == SET) & col("warehouse").isNotNull() & col("quantity").isNotNull()
    )


def is_transfer() -> Column:
    is_complete = (
        col("warehouse").isNotNull()
        & col("to_warehouse").isNotNull()
        & col("quantity").isNotNull()
    )
    return (col("op") == TRANSFER) & is_complete


def is_purchase() -> Column:
    return col("op") == BUY


def counts(commands: DataFrame) -> DataFrame:
    return commands.filter(is_count()).select(*STOCK_KEY, "quantity", *COMMAND_ORDER)


def get_distinct_transfers(commands: DataFrame) -> DataFrame:
    """Return transfers that have all required fields, deduplicated by ``op_id``."""
    transfers = commands.filter(is_transfer()).withColumnRenamed(
        "warehouse", "from_warehouse"
    )
    columns = [
        "op_id",
        "product_id",
        "from_warehouse",
        "to_warehouse",
        "quantity",
        "requested_at",
    ]
    return transfers.select(*columns).dropDuplicates(["op_id"])


def get_distinct_purchases(commands: DataFrame) -> DataFrame:
    """Return purchases deduplicated by ``op_id``."""
    purchases = commands.filter(is_purchase()).select(
        "op_id", "product_id", "buyer", "requested_at"
    )
    return purchases.dropDuplicates(["op_id"])


def get_incomplete_commands(commands: DataFrame) -> DataFrame:
    """Return the distinct stock counts and transfers that are missing a required field."""
    return commands.filter(
        col("op").isin(SET, TRANSFER) & ~is_count() & ~is_transfer()
    ).distinct()


def get_latest_counts(stock_counts: DataFrame) -> DataFrame:
    return last_per_key(stock_counts, STOCK_KEY, COMMAND_ORDER)


def get_valid_commands(commands: DataFrame) -> DataFrame:
    """Return stock counts, transfers and purchases that have all required fields, deduplicated by ``op_id``."""
    return commands.filter(is_count() | is_transfer() | is_purchase()).dropDuplicates(
        ["op_id"]
    )


def get_affected_keys(stock_counts: DataFrame, transfers: DataFrame) -> DataFrame:
    return (
        stock_counts.select(*STOCK_KEY)
        .union(_explode_transfer_legs(transfers).select(*STOCK_KEY))
        .distinct()
    )


def movements(transfers: DataFrame) -> DataFrame:
    """Return the inbound, outbound and net transfer quantities per product and warehouse."""
    totals = (
        _explode_transfer_legs(transfers)
        .groupBy(*STOCK_KEY)
        .agg(*(F.sum(name).alias(name) for name in ("moved_in", "moved_out")))
    )
    return totals.withColumn("net_change", col("moved_in") - col("moved_out"))


def balances(stock_counts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return the balance per product and warehouse: the latest count (0 if none) plus subsequent transfers."""
    return checkpoints(stock_counts, transfers).select(*STOCK_KEY, "quantity")


def checkpoints(stock_counts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return ``balances`` with the latest count's timestamp and ID and the latest transfer's timestamp."""
    return _apply_transfer_legs(
        _counts_to_checkpoints(stock_counts), _explode_transfer_legs(transfers)
    )


def advance_checkpoints(
    stored: DataFrame,
    stock_counts: DataFrame,
    transfers: DataFrame,
    get_transfers_since: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Incrementally update the ``stored`` checkpoints with new commands, which may arrive out of order.

    Transfers are commutative, so even a late-arriving one needs only the checkpoint. Only a late count,
    timestamped between the stored count and the latest transfer, requires replaying subsequent transfers.
    ``get_transfers_since`` must return those, given the ``product_id`` and ``requested_at`` of the late counts.
    """
    previous = stored.select(
        *STOCK_KEY, struct("counted_at", "count_id").alias("stored_count"), "moved_at"
    )
    is_stale = struct("counted_at", "count_id") < col("stored_count")
    joined = _counts_to_checkpoints(stock_counts).join(previous, STOCK_KEY, "left")
    new_counts = materialize(
        joined.filter(~is_stale.eqNullSafe(True)).drop("stored_count")
    )
    late_counts = new_counts.filter(
        col("counted_at") <= col("moved_at")
    ).withColumnRenamed("counted_at", "requested_at")
    legs = _explode_transfer_legs(transfers).unionByName(
        _explode_transfer_legs(get_transfers_since(late_counts)).join(
            late_counts, STOCK_KEY, "left_semi"
        )
    )
    return _apply_transfer_legs(
        new_counts.unionByName(stored.join(new_counts, STOCK_KEY, "left_anti")), legs
    )


def allocate_stock(inventory: DataFrame, purchases: DataFrame) -> DataFrame:
    """Assign each purchase an ``outcome`` and ``warehouse``, allocating a product's nth unit to its nth purchase."""
    ranked_purchases = number_rows(purchases, ["product_id"], COMMAND_ORDER, "unit")
    demand = purchases.groupBy("product_id").agg(count("*").alias("demand"))
    in_stock = inventory.select(*STOCK_KEY, "quantity").filter(col("quantity") > 0)
    cumulative_stock = (
        Timelines.of(in_stock, ["product_id"], ["warehouse"])
        .look_back(below=prefix_sum(col("quantity")))
        .rows
    )

    first_unit = col("below") + 1
    last_unit = least(col("below") + col("quantity"), "demand")
    blocks = sequence(
        floor_divide(first_unit, _UNITS_PER_BLOCK),
        floor_divide(last_unit, _UNITS_PER_BLOCK),
    )
    stock_blocks = (
        skew_safe_join(cumulative_stock, demand, "product_id", "inner")
        .filter(first_unit <= last_unit)
        .withColumn("block", explode(blocks))
        .withColumnRenamed("product_id", "stocked_id")
    )
    join_condition = [
        col("product_id") == col("stocked_id"),
        floor_divide(col("unit"), _UNITS_PER_BLOCK) == col("block"),
        col("unit").between(first_unit, last_unit),
    ]
    outcome = (
        when(col("warehouse").isNull(), OUT_OF_STOCK).otherwise(SOLD).alias("outcome")
    )
    return ranked_purchases.join(stock_blocks, join_condition, "left").select(
        "op_id", "product_id", "buyer", outcome, "warehouse"
    )


def deduct_sales(inventory: DataFrame, outcomes: DataFrame) -> DataFrame:
    sales = (
        outcomes.filter(col("outcome") == SOLD)
        .groupBy(*STOCK_KEY)
        .agg(count("*").alias("sold"))
    )
    remaining = col("quantity") - coalesce("sold", lit(0))
    return (
        inventory.join(sales, STOCK_KEY, "left")
        .withColumn("quantity", remaining)
        .select(*inventory.columns)
    )


def _counts_to_checkpoints(stock_counts: DataFrame) -> DataFrame:
    return get_latest_counts(stock_counts).withColumnsRenamed(
        {"requested_at": "counted_at", "op_id": "count_id"}
    )


def _apply_transfer_legs(base_checkpoints: DataFrame, legs: DataFrame) -> DataFrame:
    count_position = struct(
        col("counted_at").alias("requested_at"), col("count_id").alias("op_id")
    )
    delta = when(struct(*COMMAND_ORDER) < count_position, 0).otherwise(
        col("moved_in") - col("moved_out")
    )
    moved_at = col("requested_at").alias("moved_at")
    deltas = skew_safe_join(legs, base_checkpoints, STOCK_KEY).select(
        *STOCK_KEY, delta.alias("quantity"), moved_at
    )
    # Group by a struct: plain columns would reuse the join's partitioning and prevent splitting skewed keys.
    grouped = union_all([base_checkpoints, deltas]).groupBy(
        struct(*STOCK_KEY).alias("key")
    )
    watermarks = {
        name: F.max(name).alias(name) for name in ("counted_at", "count_id", "moved_at")
    }
    return grouped.agg(
        F.sum("quantity").alias("quantity"), *watermarks.values()
    ).select("key.*", "quantity", *watermarks)


def _explode_transfer_legs(transfers: DataFrame) -> DataFrame:
    def build_leg(warehouse_col: str, moved_in: Column, moved_out: Column) -> Column:
        return struct(
            col(warehouse_col).alias("warehouse"),
            moved_in.alias("moved_in"),
            moved_out.alias("moved_out"),
        )

    quantity = col("quantity")
    zero = lit(0).cast("bigint")
    legs = array(
        build_leg("from_warehouse", zero, quantity),
        build_leg("to_warehouse", quantity, zero),
    )
    return transfers.select("product_id", *COMMAND_ORDER, inline(legs))
