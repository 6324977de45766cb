"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlens.llm.arrays import bounded_slices

# Bytes of text processed per slice. A longer text is not split and gets its own slice.
SLICE_BYTES = 1 << 21

Built = TypeVar("Built")
Columns = Sequence[Any]


class WorkerSingleton(Generic[Built]):
    """An object lazily initialized from a broadcast factory, once per Python worker, and reused across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[], Built]):
        self._shared = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(build)}
        )

    def get(self) -> Built:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["recipe"])()
        return cache["built"]


def slices_by_bytes(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Slice a string, binary or list array into chunks of about ``limit`` bytes or elements. Primitive arrays are not split."""
    if pa.types.is_primitive(values.type):
        return bounded_slices(np.zeros(len(values)), limit)
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return bounded_slices(sizes.fill_null(0).to_numpy(), limit)


def apply_batch_udf(
    func: Callable[..., Columns], schema: str, *input_cols: Column
) -> Column:
    """Apply ``func`` to the input columns as Arrow arrays and return its outputs as a struct column.

    Only ``input_cols`` are serialized to Python. The largest must come first, since it determines the slice sizes.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in slices_by_bytes(columns[0]):
                yield _as_batch(
                    func(*(column[row_slice] for column in columns)), arrow_schema
                ).to_struct_array()

    input_struct = struct(
        *(
            input_col.alias(f"argument{index}")
            for index, input_col in enumerate(input_cols)
        )
    )
    return arrow_udf(apply_to_slices, spark_schema)(input_struct)


def apply_row_udf(
    func: Callable[..., tuple], schema: str, *input_cols: Column
) -> Column:
    """Like ``apply_batch_udf``, but call ``func`` once per row."""

    def apply_to_rows(*columns: pa.Array) -> Columns:
        return list(zip(*map(func, *(column.to_pylist() for column in columns))))

    return apply_batch_udf(apply_to_rows, schema, *input_cols)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield lists of columns that match ``schema``."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (_as_batch(columns, arrow_schema) for columns in func(batches)),
        spark_schema,
    )


def aggregate_counts(
    df: DataFrame, count: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum the per-batch count vectors of length ``size``, first within each partition and then across partitions."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = sum(map(count, batches), np.zeros(size, np.int64))
        yield np.flatnonzero(counts), counts[counts != 0]

    sparse_counts = (
        map_batches(df, count_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    return totals


def _as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
