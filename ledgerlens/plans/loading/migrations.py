"""Full-refresh loads of the shop's raw CSV records into relational, document and key-value formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from ledgerlens.maintenance.shop_loads import (
    load_collections,
    load_key_values,
    load_tables,
)
from ledgerlens.operators.documents import build_integrity_report, union_collections
from ledgerlens.operators.records import diff_first_and_last_records, split_records
from ledgerlens.schemas import SHOP_ENTITIES, Entity
from ledgerlens.sources.store import Store
from ledgerlens.sources.tables import read_table


def shop_checked_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the five typed tables, enforcing types and keys, and return each record's load status.

    Parent sources load first, each in ``record_no`` order, skipping the header. The first matching status
    applies: ``malformed`` (not a single RFC 4180 record with the source's fields), ``bad_value`` (missing
    key, or a value that is invalid for its type), ``duplicate_key`` (an earlier record with the same key
    was loaded), ``missing_parent``, ``loaded``. Values are never trimmed or repaired.

    Writes ``shop_users`` and the four other tables. Invalid records are written to ``rejected``.
    """
    return load_tables(Store(spark, output), _read_raw_records(spark, data_dir))


def shop_document_migration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write five collections of JSON documents keyed by ``_id``, and return the stored documents.

    Only numeric fields are validated: timestamps remain strings and foreign keys are not enforced. The first
    valid record per key is kept, and all other records are written to ``rejected``.
    """
    return union_collections(_load_and_read_collections(spark, data_dir, output))


def shop_integrity_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    expensive_above: int = 1000,
) -> DataFrame:
    """Load the collections, then count documents, orders with no matching user, and expensive orders.

    Document stores don't enforce foreign keys, so this report is where orphaned references are detected.
    """
    return build_integrity_report(
        _load_and_read_collections(spark, data_dir, output), expensive_above
    )


def shop_keyvalue_migration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one key-value record per entity, and return one row per field.

    Values are not cast, so ``user:007`` and ``user:7`` are different keys. The last record per key fully
    overwrites earlier ones. Writes ``entities``, and sends malformed records to ``rejected``.
    """
    store = Store(spark, output)
    load_key_values(store, _read_raw_records(spark, data_dir))
    return store.read("entities").select(
        "entity_key", explode("fields").alias("field_name", "field_value")
    )


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields that would differ between a first-write-wins store and a last-write-wins store."""
    return diff_first_and_last_records(
        split_records(_read_raw_records(spark, data_dir))
    )


def _read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_csv_records")


def _load_and_read_collections(
    spark: SparkSession, data_dir: str, output: str | None
) -> dict[Entity, DataFrame]:
    store = Store(spark, output)
    load_collections(store, _read_raw_records(spark, data_dir))
    return {entity: store.read(entity.collection) for entity in SHOP_ENTITIES}
