"""Jobs that import and export the shop tables as directories of quoted CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from ledgerlens.operators.csv_lines import assemble_records, number_lines
from ledgerlens.operators.relational import row_counts, union_all
from ledgerlens.operators.shop_tables import stacked
from ledgerlens.schemas import SHOP_ENTITIES, TYPED_SHOP_ENTITIES
from ledgerlens.sources.csv_files import read_csv, read_lines, write_csv
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import list_existing_tables, read_table

log = logging.getLogger(__name__)


def csv_export(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write each typed shop table as CSV to a new ``<output>/<table>`` directory, and return the row counts."""
    tables = {
        entity.table: read_table(spark, data_dir, entity.table)
        for entity in TYPED_SHOP_ENTITIES
    }
    for name, df in tables.items():
        write_csv(df, f"{output}/{name}")
    return row_counts(tables)


def csv_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the typed shop tables from the CSV files in ``<data_dir>/<table>``, and return all their rows."""
    tables = {
        entity.table: read_csv(spark, f"{data_dir}/{entity.table}", entity.schema)
        for entity in TYPED_SHOP_ENTITIES
    }
    with Store(spark, output).commit() as commit:
        stored = commit.replace_all(tables)
    return stacked({entity: stored[entity.table] for entity in TYPED_SHOP_ENTITIES})


def csv_records_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split possibly malformed CSV files into records, and write ``shop_csv_records`` for the validated loads.

    Reads the ``shop_csv_lines`` table if it exists, otherwise the file or directory ``<data_dir>/<source>.csv``
    for each of the five sources. Consecutive lines form a record if they parse to exactly the source's
    fields. A line that doesn't start a valid record is kept as a separate ``damaged`` record, and parsing
    resumes on the next line. The ``sound`` and ``damaged`` counts are logged and saved in the
    ``record_counts`` property.
    """
    if "shop_csv_lines" in list_existing_tables(spark, data_dir):
        lines = read_table(spark, data_dir, "shop_csv_lines").withColumn(
            "file", col("source_name")
        )
    else:
        sources = (
            read_lines(spark, f"{data_dir}/{entity.name}.csv", entity.name)
            for entity in SHOP_ENTITIES
        )
        lines = number_lines(union_all(sources))
    num_fields = create_map(
        *(
            lit(item)
            for entity in SHOP_ENTITIES
            for item in (entity.name, len(entity.fields))
        )
    )
    counts = {entity.name: {"sound": 0, "damaged": 0} for entity in SHOP_ENTITIES}
    records = assemble_records(
        lines.filter(col("source_name").isin(*counts)), num_fields[col("source_name")]
    )
    with Store(spark, output).commit(record_counts=counts) as commit:
        stored = commit.replace("shop_csv_records", records)
        for source, is_malformed, count in (
            stored.groupBy("source_name", "damaged").count().collect()
        ):
            counts[source]["damaged" if is_malformed else "sound"] = count
    log.info("records: %s", counts)
    return stored
