"""An extendible hashing directory (Fagin et al., 1979), stored as a DataFrame so it needn't fit on one machine.

The directory has ``2 ** depth`` slots, indexed by the leading bits of a hash. Each bucket covers the slots
that share its prefix, which may be shorter than ``depth``. A bucket id is that prefix with a 1 bit
prepended, so the root bucket is 1, and bucket ``b`` splits into ``2b`` and ``2b + 1``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    call_function,
    col,
    explode,
    lit,
    sequence,
    shiftleft,
    shiftright,
)

from ledgerlens.llm.frames import materialize
from ledgerlens.llm.hash_chains import HASH_BITS


@dataclass(frozen=True)
class Directory:
    """Maps each ``slot`` to its ``bucket``, the bucket's ``local_depth``, and the ``batch`` that last wrote it."""

    slots: DataFrame
    depth: int

    @classmethod
    def empty(cls, spark: SparkSession) -> "Directory":
        return cls(
            spark.range(1, numPartitions=1).selectExpr(
                "id slot", "1L bucket", "0 local_depth", "0 batch"
            ),
            0,
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Join each row to the directory slot for its ``hash``."""
        return df.withColumn("slot", shiftright("hash", HASH_BITS - self.depth)).join(
            self.slots, "slot"
        )

    def doubled(self, times: int) -> "Directory":
        """Return a directory with the same buckets and ``2 ** times`` as many slots per bucket."""
        expanded_slots = explode(
            sequence(shiftleft("slot", times), shiftleft(col("slot") + 1, times) - 1)
        )
        return Directory(
            self.slots.withColumn("slot", expanded_slots), self.depth + times
        )

    def replacing(
        self, old_buckets_df: DataFrame, new_buckets_df: DataFrame, batch: int
    ) -> "Directory":
        """Reassign slots from the old buckets to the new ones, doubling the directory as needed."""
        depth = max(
            self.depth, new_buckets_df.agg(F.max("local_depth")).first()[0] or 0
        )
        retained_directory = Directory(
            self.slots.join(old_buckets_df, "bucket", "left_anti"), self.depth
        ).doubled(depth - self.depth)
        slot = explode(sequence(*prefix_range(depth)))
        return Directory(
            retained_directory.slots.unionByName(
                new_buckets_df.withColumns({"slot": slot, "batch": lit(batch)})
            ),
            depth,
        )


def split_buckets(bucketed_df: DataFrame, capacity: int, bits: int) -> DataFrame:
    """Split the buckets in ``bucketed_df`` until each ``load`` is within ``capacity``, and return the resulting buckets.

    All splits are computed at once from the load of every hash prefix of up to ``bits`` bits. A bucket whose
    keys all have the same hash isn't split, since only the collision chain can distinguish them.
    """
    max_depth_bucket = (shiftright("hash", HASH_BITS - bits) + (1 << bits)).alias(
        "finest"
    )
    agg_exprs = (
        F.sum("load").alias("load"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    prefix_stats_df = materialize(
        bucketed_df.groupBy("bucket", "local_depth", max_depth_bucket).agg(*agg_exprs)
    )
    depth = explode(sequence("local_depth", lit(bits - 1)))
    overflowing_df = (
        prefix_stats_df.withColumn("depth", depth)
        .groupBy(
            call_function("shiftright", "finest", bits - col("depth")).alias("bucket"),
            "depth",
        )
        .agg(
            ((F.sum("load") > capacity) & (F.min("lowest") < F.max("highest"))).alias(
                "splits"
            )
        )
        .filter("splits")
    )
    child_buckets_df = overflowing_df.select(
        explode(array(2 * col("bucket"), 2 * col("bucket") + 1)), col("depth") + 1
    )
    return (
        prefix_stats_df.select("bucket", "local_depth")
        .union(child_buckets_df)
        .distinct()
        .join(overflowing_df, "bucket", "left_anti")
    )


def prefix_range(bits: int) -> tuple[Column, Column]:
    """Return the first and last hash prefix of length ``bits`` covered by each row's bucket."""

    def shift_left(value: Column, num_bits: Column) -> Column:
        return call_function("shiftleft", value.cast("long"), num_bits)

    suffix_bits = bits - col("local_depth")
    first_prefix = shift_left(
        col("bucket") - shift_left(lit(1), col("local_depth")), suffix_bits
    )
    return first_prefix, first_prefix.bitwiseOR(
        bitwise_not(shift_left(lit(-1), suffix_bits))
    )
