"""Products bought in the same order: top pairs, association rules and frequent sets.

An order of n products has n²/2 pairs, so one huge order would swamp a plain self-join. Every
operator here first proves most pairs irrelevant and never lists them. The results are exact.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    stack,
    xxhash64,
)

from ledgerlens.operators.relational import (
    skew_safe_join,
    top_n,
    top_n_per_key,
    union_all,
)
from ledgerlens.operators.timelines import Timelines, prefix_sum
from ledgerlens.sources.scratch import materialize

# A basket with more products is large: it is paired in tiles of about this size, on several tasks.
TILE_SIZE = 128

# How many products of each of two kinds are paired with all others, to learn what count a top pair must reach.
_SEED_PRODUCTS = 64
# Keeps a floating-point comparison from ruling out a pair that ties exactly.
_ROUNDING_TOLERANCE_FACTOR = 1 - 1e-9


def build_basket_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per existing order and product on it, with its number of ``lines`` and the ``basket_size``."""
    members = (
        items.filter(col("product_id").isNotNull())
        .groupBy("order_id", "product_id")
        .agg(F.count("*").alias("lines"))
    )
    # Counting through ``lines`` keeps both uses of ``members`` alike, so that they share one shuffle.
    sizes = members.groupBy("order_id").agg(
        count_if(col("lines") > 0).alias("basket_size")
    )
    return materialize(
        skew_safe_join(
            members,
            sizes.join(orders.select("order_id"), "order_id"),
            "order_id",
            "inner",
        )
    )


def get_top_pairs(members: DataFrame, count: int) -> DataFrame:
    """The ``count`` pairs of products with the most pairs of lines in a common order.

    A few *seeds* are paired with everything: the heaviest products, by their sum of squared lines,
    and the lowest ids of the largest order, which win its ties. That gives a last place for the other
    pairs to beat, and only those that can are counted.
    """
    members = members.filter(col("basket_size") > 1)
    lines = col("lines").cast("double")
    weights = materialize(
        members.groupBy("product_id").agg(F.sum(lines * lines).alias("weight"))
    )
    rankings = weights.orderBy(desc("weight"), "product_id"), members.orderBy(
        desc("basket_size"), "product_id"
    )
    seeds = {
        row[0]
        for ranked in rankings
        for row in ranked.select("product_id").take(max(_SEED_PRODUCTS, 2 * count))
    }
    is_seed = col("product_id").isin(seeds)

    once = ~col("other_id").isin(seeds) | (col("product_id") < col("other_id"))
    best = materialize(
        _rank_top_pairs(
            _count_pairs(
                _join_product_pairs(members.filter(is_seed), members).filter(once)
            ),
            count,
        )
    )
    last = best.filter(col("place") == count).first()
    heaviest_other = weights.filter(~is_seed).agg(F.max("weight")).first()[0] or 0
    # A pair's count is a dot product, so by Cauchy-Schwarz it is at most the geometric mean of the weights.
    if (
        last is not None
        and heaviest_other < last.pair_count * _ROUNDING_TOLERANCE_FACTOR
    ):
        return best
    others = members.filter(~is_seed)
    if last is None:
        meetings = _join_product_pairs(others, others).filter(
            col("product_id") < col("other_id")
        )
    else:
        heavy = weights.filter(
            col("weight") * heaviest_other
            >= last.pair_count**2 * _ROUNDING_TOLERANCE_FACTOR
        )
        meetings = _get_candidate_pairs(
            materialize(others.join(heavy, "product_id", "left_semi")), last
        )
    return _rank_top_pairs(
        best.drop("place").unionByName(_count_pairs(meetings)), count
    )


def mine_association_rules(members: DataFrame, min_baskets: int) -> DataFrame:
    """Both directions of every pair found in at least ``min_baskets`` baskets, with confidence and lift."""
    pairs = (
        _get_pair_occurrences(members, min_baskets)
        .groupBy("product_id", "support", "other_id", "other_support")
        .agg(F.count("*").alias("basket_count"))
        .filter(col("basket_count") >= min_baskets)
    )
    baskets = members.agg(count_distinct("order_id")).scalar()
    lift = (
        col("basket_count").cast("double")
        * baskets
        / (col("support").cast("double") * col("other_support"))
    )
    both_ways = stack(
        lit(2),
        "product_id",
        "other_id",
        "support",
        "other_id",
        "product_id",
        "other_support",
    )
    return (
        pairs.select(
            both_ways.alias("product_id", "also_product_id", "support"),
            "basket_count",
            lift.alias("lift"),
        )
        .withColumn("confidence", col("basket_count") / col("support"))
        .select("product_id", "also_product_id", "basket_count", "confidence", "lift")
    )


def mine_frequent_itemsets(members: DataFrame, min_baskets: int) -> DataFrame:
    """Every set of two or more products that at least ``min_baskets`` baskets contain.

    Sets grow one product at a time, from the rarest to the most common (Zaki's Eclat, 2000): two
    frequent sets in one basket that differ only in their last product make an occurrence of the
    next size. A basket therefore yields only candidates, however large it is.
    """
    occurrences = _get_pair_occurrences(members, min_baskets).withColumn(
        "stem", array().cast("array<bigint>")
    )
    found = []
    while True:
        sets = occurrences.select(
            "order_id",
            "basket_size",
            array_append("stem", col("product_id")).alias("stem"),
            col("other_id").alias("product_id"),
            col("other_support").alias("support"),
        )
        counts = sets.groupBy("stem", "product_id").agg(
            F.count("*").alias("basket_count")
        )
        frequent = materialize(counts.filter(col("basket_count") >= min_baskets))
        found.append(frequent)
        shared_stems = frequent.groupBy("stem").count().filter(col("count") > 1)
        if shared_stems.isEmpty():
            break
        extensible = frequent.join(shared_stems, "stem", "left_semi")
        sets = materialize(sets.join(extensible, ["stem", "product_id"], "left_semi"))
        occurrences = _pair_with_higher_support(sets, ["order_id", "stem"])

    products = sort_array(array_append("stem", col("product_id")))
    return union_all(found).select(
        products.alias("product_ids"),
        (size("stem") + 1).alias("set_size"),
        "basket_count",
    )


def _rank_top_pairs(pairs: DataFrame, count: int) -> DataFrame:
    return top_n(pairs, [desc("pair_count"), "product_a", "product_b"], count).select(
        "place", *pairs.columns
    )


def _count_pairs(meetings: DataFrame) -> DataFrame:
    pair = least("product_id", "other_id").alias("product_a"), greatest(
        "product_id", "other_id"
    ).alias("product_b")
    return meetings.groupBy(*pair).agg(
        F.sum(col("lines") * col("other_lines")).alias("pair_count")
    )


def _rename_as_other(members: DataFrame) -> DataFrame:
    return members.withColumnsRenamed(
        {"product_id": "other_id", "lines": "other_lines"}
    )


def _join_product_pairs(members: DataFrame, others: DataFrame) -> DataFrame:
    return _salted_basket_join(members, _rename_as_other(others), ["order_id"])


def _get_candidate_pairs(members: DataFrame, last: Row) -> DataFrame:
    """Rows of order and product pair, complete for every pair that ranks before ``last``.

    An order adds to a pair at most the lines of its lower product times the order's most lines. That
    product sets its largest orders aside for as long as they couldn't beat ``last`` together. A
    contender thus meets in some other order, and those set aside are only probed for the pairs seen.
    """
    widest = members.groupBy("order_id").agg(F.max("lines").alias("most_lines"))
    bounded = skew_safe_join(members, widest, "order_id", "inner").withColumn(
        "most", col("lines") * col("most_lines")
    )
    largest_first = Timelines.of(
        materialize(bounded), ["product_id"], [-col("basket_size"), "order_id"]
    )
    needed = last.pair_count + (col("product_id") > last.product_a).cast("int")
    is_aside = (col("basket_size") > TILE_SIZE) & (
        col("most_before") + col("most") < needed
    )
    marked = materialize(
        largest_first.look_back(most_before=prefix_sum(col("most"))).rows
    )

    listed = materialize(
        _join_product_pairs(marked.filter(~is_aside), members).filter(
            col("product_id") < col("other_id")
        )
    )
    seen = listed.select("product_id", "other_id").distinct()
    probes = seen.join(marked.filter(is_aside).drop("basket_size"), "product_id")
    return union_all(
        [listed, probes.join(_rename_as_other(members), ["order_id", "other_id"])]
    )


def _get_pair_occurrences(members: DataFrame, min_baskets: int) -> DataFrame:
    """Rows of basket and product pair, complete for every pair found in ``min_baskets`` baskets or more.

    Each product sets its ``min_baskets - 1`` largest large baskets aside. A frequent pair then still
    meets in the smallest basket it shares (the prefix filter of Chaudhuri et al., 2006), so the
    baskets set aside are only probed for pairs that were seen elsewhere.
    """
    supports = members.groupBy("product_id").agg(F.count("*").alias("support"))
    frequent = supports.filter(col("support") >= min_baskets)
    has_large_baskets = not members.filter(col("basket_size") > TILE_SIZE).isEmpty()
    members = skew_safe_join(
        members.filter(col("basket_size") > 1).drop("lines"),
        frequent,
        "product_id",
        "inner",
    )
    if not has_large_baskets:
        return _pair_with_higher_support(members, ["order_id"])

    members = materialize(members)
    large = members.filter(col("basket_size") > TILE_SIZE).drop("support")
    largest = top_n_per_key(
        large, ["product_id"], [desc("basket_size"), "order_id"], min_baskets - 1
    )
    aside = materialize(largest.drop("place"))
    kept = members.join(aside, ["order_id", "product_id"], "left_anti")
    listed = materialize(_pair_with_higher_support(kept, ["order_id"]))

    seen = listed.drop("order_id", "basket_size").distinct()
    first_aside = seen.join(aside, "product_id").join(
        large.withColumnRenamed("product_id", "other_id"),
        ["order_id", "other_id"],
        "left_semi",
    )
    only_other_aside = seen.join(
        aside.withColumnRenamed("product_id", "other_id"), "other_id"
    ).join(
        kept.filter(col("basket_size") > TILE_SIZE),
        ["order_id", "product_id"],
        "left_semi",
    )
    return union_all([listed, first_aside, only_other_aside])


def _pair_with_higher_support(members: DataFrame, within: list[str]) -> DataFrame:
    """Pair each product with those of higher support, so that a bestseller starts the fewest pairs."""
    others = members.withColumnsRenamed(
        {"product_id": "other_id", "support": "other_support"}
    )
    support = col("support")
    other_support = col("other_support")
    rarer = (support < other_support) | (
        (support == other_support) & (col("product_id") < col("other_id"))
    )
    return _salted_basket_join(members, others, within).filter(rarer)


def _salted_basket_join(
    members: DataFrame, others: DataFrame, within: list[str]
) -> DataFrame:
    """Join within baskets. A large basket's ``others`` are dealt into tiles and its members visit each."""
    tiles = ceil(col("basket_size") / TILE_SIZE)
    dealt = others.withColumn("tile", pmod(xxhash64("other_id"), tiles)).drop(
        "basket_size"
    )
    visiting = members.withColumn("tile", explode(sequence(lit(0), tiles - 1)))
    return visiting.join(dealt, [*within, "tile"]).drop("tile")
