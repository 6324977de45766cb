"""Parsing and validation of raw CSV records from the shop's five sources, by target store type.

A relational load validates types, primary keys and foreign keys, and keeps the first valid record per key.
A document load validates only numbers and primary keys. A key-value load skips validation and keeps the
last record per key.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat_ws,
    create_map,
    explode,
    get,
    inline,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    size,
    when,
)

from ledgerlens.functions.csv_text import matches_type_format, parse_value, split_record
from ledgerlens.operators.relational import last_per_key, skew_safe_join, union_all
from ledgerlens.schemas import ID, PRICE, QUANTITY, SHOP_ENTITIES, Entity

LOADED, MALFORMED = "loaded", "malformed"

# Fields with the same name have the same type across all sources.
_FIELD_TYPES = {
    field.name: field.type for entity in SHOP_ENTITIES for field in entity.fields
}
_SOURCE_KEY = ["source_name", "row_key"]


def split_records(raw: DataFrame) -> DataFrame:
    """Drop each source's header and split the records into ``fields``, which is null for a malformed record."""
    known_records = raw.filter(
        col("source_name").isin([entity.name for entity in SHOP_ENTITIES])
    )
    # Safe to broadcast: one row for each of the five sources.
    headers = broadcast(
        known_records.groupBy("source_name").agg(F.min("record_no").alias("header_no"))
    )
    data_records = known_records.join(headers, "source_name").filter(
        col("record_no") > col("header_no")
    )
    tokenized = data_records.select(
        *raw.columns, split_record(col("record_text")).alias("fields")
    )
    has_expected_field_count = size("fields") == _by_source(
        lambda entity: len(entity.fields)
    )
    return tokenized.withColumn("fields", when(has_expected_field_count, col("fields")))


def parse_as_rows(tokenized: DataFrame) -> DataFrame:
    """Parse fields into typed columns, with either a ``row_key`` or a record-level validation error in ``flaw``."""
    return _parse_records(tokenized, parse_value)


def parse_as_documents(tokenized: DataFrame) -> DataFrame:
    """Like ``parse_as_rows``, but timestamps and prices remain strings and quantities are 64-bit integers."""
    return _parse_records(tokenized, _document_value)


def find_orphan_records(parsed: DataFrame) -> DataFrame:
    """Return the ``record_no`` of each otherwise valid record that references a parent that won't be loaded."""
    loaded_keys, orphan_dfs = {}, []
    for entity in SHOP_ENTITIES:
        records = parsed.filter(
            (col("source_name") == entity.name) & col("row_key").isNotNull()
        )
        is_orphan = lit(False)
        for field in entity.foreign_keys:
            records = skew_safe_join(
                records, loaded_keys[field.parent], col(field.name) == col(field.parent)
            )
            is_orphan |= col(field.name).isNotNull() & col(field.parent).isNull()
        loaded_keys[entity.name] = (
            records.filter(~is_orphan)
            .select(col("row_key").alias(entity.name))
            .distinct()
        )
        orphan_dfs.append(records.filter(is_orphan).select("record_no"))
    return union_all(orphan_dfs)


def find_key_violations(
    parsed: DataFrame, orphans: DataFrame | None = None
) -> DataFrame:
    """Return the ``record_no`` and ``verdict`` of each otherwise valid record that violates a key constraint.

    Only key columns are shuffled.
    """
    keys = parsed.filter(col("row_key").isNotNull()).select("record_no", *_SOURCE_KEY)
    orphans = keys.select("record_no").limit(0) if orphans is None else orphans
    flagged = keys.join(
        orphans.withColumn("verdict", lit("missing_parent")), "record_no", "left"
    )
    first_valid = (
        flagged.filter(col("verdict").isNull())
        .groupBy(*_SOURCE_KEY)
        .agg(F.min("record_no").alias("winner"))
    )
    violation = when(col("record_no") > col("winner"), "duplicate_key").otherwise(
        col("verdict")
    )
    return (
        skew_safe_join(flagged, first_valid, _SOURCE_KEY)
        .select("record_no", violation.alias("verdict"))
        .dropna()
    )


def with_load_status(df: DataFrame, violations: DataFrame) -> DataFrame:
    return df.join(violations, "record_no", "left").withColumn(
        "verdict", coalesce("flaw", "verdict", lit(LOADED))
    )


def loaded(validated: DataFrame, entity: Entity) -> DataFrame:
    is_loaded = (col("source_name") == entity.name) & (col("verdict") == LOADED)
    return validated.filter(is_loaded).select(*entity.columns)


def rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(col("verdict") != LOADED).select(
        "record_no", "source_name", "record_text", "verdict"
    )


def malformed(tokenized: DataFrame) -> DataFrame:
    return rejected(
        tokenized.filter(col("fields").isNull()).withColumn("verdict", lit(MALFORMED))
    )


def build_key_value_records(tokenized: DataFrame) -> DataFrame:
    """Return one row per ``entity_key`` (e.g. ``user:7``) with its last record's ``fields`` as a map."""
    return last_per_key(_with_text_key(tokenized), _SOURCE_KEY, ["record_no"]).select(
        concat_ws(":", _by_source(lambda entity: entity.key_prefix), "row_key").alias(
            "entity_key"
        ),
        map_from_arrays(_field_names(), "fields").alias("fields"),
    )


def diff_first_and_last_records(tokenized: DataFrame) -> DataFrame:
    """Return the fields that differ between the first and last record of each key."""
    has_changed = col("first_text") != col("last_text")
    return (
        _with_text_key(tokenized)
        .groupBy(*_SOURCE_KEY)
        .agg(
            min_by("fields", "record_no").alias("first_text"),
            max_by("fields", "record_no").alias("last_text"),
        )
        .filter(has_changed)
        .withColumn("field_name", _field_names())
        .select(
            *_SOURCE_KEY, inline(arrays_zip("field_name", "first_text", "last_text"))
        )
        .filter(has_changed)
    )


def _by_source(get_value: Callable[[Entity], object]) -> Column:
    """Look up the value for the record's source. The result is null where ``get_value`` returns None."""
    values = {entity.name: get_value(entity) for entity in SHOP_ENTITIES}
    entries = (
        lit(part) for entry in values.items() if entry[1] is not None for part in entry
    )
    return create_map(*entries)[col("source_name")]


def _field_names() -> Column:
    return _by_source(lambda entity: entity.columns)


def _field_text(name: str) -> Column:
    return get(
        "fields",
        _by_source(
            lambda entity: (
                entity.columns.index(name) if name in entity.columns else None
            )
        ),
    )


def _with_text_key(tokenized: DataFrame) -> DataFrame:
    # Use explode to drop malformed records. A filter would be pushed down and split each record twice.
    valid_fields = explode(when(col("fields").isNotNull(), array("fields"))).alias(
        "fields"
    )
    return tokenized.select("source_name", "record_no", valid_fields).withColumn(
        "row_key", col("fields")[0]
    )


def _document_value(text: Column, value_type: str) -> Column:
    if value_type == PRICE:
        return when(matches_type_format(text, PRICE), text)
    return parse_value(text, ID) if value_type in (ID, QUANTITY) else text


def _parse_records(
    tokenized: DataFrame, parse: Callable[[Column, str], Column]
) -> DataFrame:
    raw_fields = tokenized.withColumns(
        {f"{name}_text": _field_text(name) for name in _FIELD_TYPES}
    )
    values = {
        name: parse(col(f"{name}_text"), value_type)
        for name, value_type in _FIELD_TYPES.items()
    }
    parsed = raw_fields.withColumns({**values, "row_key": parse(get("fields", 0), ID)})
    is_invalid = col("row_key").isNull()
    for name in _FIELD_TYPES:
        is_invalid |= col(name).isNull() & (col(f"{name}_text") != "")
    flagged = parsed.withColumn(
        "flaw", when(col("fields").isNull(), MALFORMED).when(is_invalid, "bad_value")
    )
    row_key = when(col("flaw").isNull(), col("row_key")).alias("row_key")
    return flagged.select(
        "record_no", "source_name", "record_text", "flaw", row_key, *_FIELD_TYPES
    )
