"""Read and write quoted CSV files, preserving field contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

# Fields may contain line breaks, so files aren't splittable. Cap the file size to allow parallel reads.
_RECORDS_PER_FILE = 1_000_000

_DIALECT = {
    "header": True,
    "escape": '"',
    # With the default value (the NUL character), the reader drops NULs from some fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new folder. Timestamps are truncated to whole seconds."""
    df.write.options(
        **_DIALECT, quoteAll=True, lineSep="\n", maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with headers, mapping fields to the schema by position.

    CSV can't distinguish null from empty strings, so both are read as empty. A record that doesn't match
    the schema fails the read instead of producing nulls.
    """
    return (
        spark.read.options(**_DIALECT, multiLine=True, mode="FAILFAST")
        .csv(path, schema)
        .fillna("")
    )


def read_lines(spark: SparkSession, path: str, source_name: str) -> DataFrame:
    """Read raw lines as ``line_text``, even if malformed. ``file``, ``block`` and ``position`` define their order."""
    return spark.read.text(path, lineSep="\n").select(
        lit(source_name).alias("source_name"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
