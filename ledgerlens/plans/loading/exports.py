"""Jobs that export typed tables to external systems and read them back."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from ledgerlens.functions.sql_text import insert_statement
from ledgerlens.operators.indexes import SALES_INDEX_KEY, build_index_entries
from ledgerlens.operators.relational import top_n
from ledgerlens.operators.roster import select_students
from ledgerlens.operators.shop_tables import split_by_foreign_keys, stacked
from ledgerlens.schemas import TYPED_SHOP_ENTITIES, Entity
from ledgerlens.sources.database import Database
from ledgerlens.sources.store import TEXT_LINES, Store
from ledgerlens.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

DATABASE_URL_SETTING = "spark.ledgerlens.jdbc.url"


def shop_database_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    url: str | None = None,
    connections: int = 8,
) -> DataFrame:
    """Recreate the shop tables and their key constraints in a relational database, and return the loaded rows.

    ``url`` defaults to the ``spark.ledgerlens.jdbc.url`` setting, falling back to an embedded database in
    local mode. Rows that would violate a foreign key are written to ``skipped`` instead.
    """
    url = url or spark.conf.get(DATABASE_URL_SETTING, None)
    database = (
        Database(spark, url, connections=connections)
        if url
        else Database.embedded(spark)
    )
    accepted, skipped = split_by_foreign_keys(_read_typed_tables(spark, data_dir))
    database.recreate(TYPED_SHOP_ENTITIES)
    for entity, df in accepted.items():
        database.fill(entity, df)
    log.info(
        "rows skipped: %d",
        Store(spark, output).publish("skipped", stacked(skipped)).count(),
    )
    return stacked({entity: database.read(entity) for entity in TYPED_SHOP_ENTITIES})


def shop_keyvalue_indexes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``indexes``: the lists, sets and sorted sets that a key-value store needs to serve the shop's queries."""
    entries = build_index_entries(
        *read_tables(
            spark, data_dir, "shop_orders", "shop_order_items", "shop_products"
        )
    )
    stored = Store(spark, output).publish("indexes", entries)
    for row in top_n(
        stored.filter(col("index_key") == SALES_INDEX_KEY), [desc("score"), "member"], 3
    ).collect():
        log.info(
            "bestseller %d: product %d, %d units", row.place, row.member, row.score
        )
    return stored


def insert_statements(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    row_id: int | None = None,
) -> DataFrame:
    """Export all students, or only ``row_id``, as INSERT statements. Writes them as text to ``statements``."""
    students = select_students(
        read_table(spark, data_dir, "roster_rows", row_id=row_id)
    ).withColumnRenamed("row_id", "id")
    if row_id is not None and students.isEmpty():
        raise LookupError(f"student {row_id} not found")
    statement = insert_statement("STUDENTS", students.schema)
    dump = students.select(col("id").alias("row_id"), statement.alias("insert_sql"))
    Store(spark, output).publish("statements", dump.select("insert_sql"), TEXT_LINES)
    return dump


def _read_typed_tables(
    spark: SparkSession, data_dir: str
) -> Mapping[Entity, DataFrame]:
    return {
        entity: read_table(spark, data_dir, entity.table)
        for entity in TYPED_SHOP_ENTITIES
    }
