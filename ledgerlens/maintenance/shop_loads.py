"""Full refreshes from the shop's raw CSV records, one for each store type.

Each load atomically replaces its tables, the ``rejected`` records and the ``row_counts`` property.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, substring_index

from ledgerlens.operators import records
from ledgerlens.operators.documents import as_documents
from ledgerlens.schemas import SHOP_ENTITIES
from ledgerlens.sources.scratch import materialize
from ledgerlens.sources.store import JSON_LINES, PARQUET, Commit, StorageFormat, Store

log = logging.getLogger(__name__)


def load_tables(store: Store, raw: DataFrame) -> DataFrame:
    """Write one typed table per source, with unique keys and no orphans. Return each record's load status."""
    parsed = materialize(
        records.parse_as_rows(records.split_records(raw)), partition_by="source_name"
    )
    orphans = materialize(records.find_orphan_records(parsed))
    with_status = records.with_load_status(
        parsed, materialize(records.find_key_violations(parsed, orphans))
    )
    tables = {
        entity.table: records.loaded(with_status, entity) for entity in SHOP_ENTITIES
    }
    with store.commit() as commit:
        _write_with_counts(
            commit, {**tables, "rejected": records.rejected(with_status)}, PARQUET
        )
    return with_status.select("record_no", "source_name", "row_key", "verdict")


def load_collections(store: Store, raw: DataFrame) -> None:
    """Write one folder of JSON documents per collection."""
    parsed = materialize(
        records.parse_as_documents(records.split_records(raw)),
        partition_by="source_name",
    )
    with_status = records.with_load_status(
        parsed, materialize(records.find_key_violations(parsed))
    )
    documents = {
        entity.collection: as_documents(records.loaded(with_status, entity), entity)
        for entity in SHOP_ENTITIES
    }
    with store.commit() as commit:
        _write_with_counts(
            commit, {**documents, "rejected": records.rejected(with_status)}, JSON_LINES
        )


def load_key_values(store: Store, raw: DataFrame) -> None:
    """Write ``entities``: one JSON record per key, containing a map of its string fields."""
    split_records = materialize(records.split_records(raw))
    tables = {
        "entities": records.build_key_value_records(split_records),
        "rejected": records.malformed(split_records),
    }
    with store.commit() as commit:
        stored = commit.replace_all(tables, JSON_LINES)
        counts = {entity.key_prefix: 0 for entity in SHOP_ENTITIES}
        counts.update(
            stored["entities"]
            .groupBy(substring_index("entity_key", ":", 1))
            .count()
            .collect()
        )
        _report_row_counts(commit, {**counts, "rejected": stored["rejected"].count()})


def _write_with_counts(
    commit: Commit, tables: Mapping[str, DataFrame], storage_format: StorageFormat
) -> None:
    observations = {name: Observation() for name in tables}
    row_count = count("*").alias("rows")
    commit.replace_all(
        {
            name: df.observe(observations[name], row_count)
            for name, df in tables.items()
        },
        storage_format,
    )
    _report_row_counts(
        commit,
        {name: observation.get["rows"] for name, observation in observations.items()},
    )


def _report_row_counts(commit: Commit, counts: dict[str, int]) -> None:
    commit.properties["row_counts"] = counts
    log.info("rows written: %s", counts)
