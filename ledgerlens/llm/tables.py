"""Input readers for the corpus jobs."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents.parquet``, dealt out to all cores if it has too few files to occupy them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if docs.rdd.getNumPartitions() < parallelism
        else docs
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``labels.parquet``: for some ``doc_id`` whether it is of good ``quality`` and whether ``toxic``, as 0 or 1."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``benchmark.parquet``: ``text`` samples that a model should perform well on."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def files_checksum(spark: SparkSession, data_dir: str, table: str) -> int | None:
    """Return a checksum of the table's file metadata that changes when a non-empty file is added, removed or rewritten."""
    metadata_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    file_hashes_df = (
        spark.read.parquet(f"{data_dir}/{table}.parquet")
        .select(metadata_hash.alias("file"))
        .distinct()
    )
    return file_hashes_df.agg(bit_xor("file")).first()[0]


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file for broadcasting. Relative paths are resolved against ``TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()
