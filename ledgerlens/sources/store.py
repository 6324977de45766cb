"""Output table storage with atomic multi-table commits.

Plain files have no transactions, and overwriting a folder destroys the old table before the new
one is complete. A job therefore writes each table to a new folder and then publishes one small
manifest that lists the current folders::

    <root>/_commits/00000002.json
    <root>/students/v2-3f9c01ab/part-....parquet

An interrupted job publishes nothing, so readers still see the previous snapshot and the job can
be rerun. Files are never deleted. A store supports one writer at a time.

The manifest also records statistics for each appended folder, which readers use for data skipping.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from math import inf
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, unix_date
from pyspark.sql.types import DateType, StructType, TimestampNTZType

from ledgerlens.functions.times import units_since_epoch
from ledgerlens.session import run_concurrently
from ledgerlens.sources.files import Folder
from ledgerlens.sources.scratch import empty_table, new_scratch_path


@dataclass(frozen=True)
class StorageFormat:
    """A table's file format and partitioning. The options apply to both reads and writes."""

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None


PARQUET = StorageFormat()
TEXT_LINES = StorageFormat("text")
JSON_LINES = StorageFormat(
    "json", {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "mode": "FAILFAST"}
)

_PARTITION_COLUMN = "store_part"


class FolderStats(NamedTuple):
    """A folder's partition, approximate row count, and min/max ``to_ordinal`` values for the tracked columns."""

    part: int | None = None
    rows: int = 0
    spans: Mapping[str, Sequence[int | None]] = {}

    def overlaps(self, column: str, lowest: float = -inf, highest: float = inf) -> bool:
        """Return whether the folder may contain a value of ``column`` in the inclusive range."""
        min_value, max_value = self.spans.get(column, (lowest, highest))
        return min_value is not None and min_value <= highest and max_value >= lowest


FolderPredicate = Callable[[FolderStats], bool]


def to_ordinal(df: DataFrame, column: str) -> Column:
    """Convert an integer, date or ``timestamp_ntz`` column to integers, preserving sort order."""
    match df.schema[column].dataType:
        case DateType():
            return unix_date(column)
        case TimestampNTZType():
            return units_since_epoch(column)
    return col(column)


class Snapshot:
    """A single version of the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self.root = root
        self._manifest = manifest

    @property
    def version(self) -> int:
        return self._manifest["version"]

    @property
    def properties(self) -> dict[str, Any]:
        """Small metadata values committed with the tables, such as the last applied batch."""
        return self._manifest["properties"]

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._manifest["tables"]))

    def contents(self, name: str) -> dict[str, FolderStats]:
        """Return the table's folder statistics, keyed by path relative to the root. Empty for a missing table."""
        entry = self._manifest["tables"].get(name, {})
        return {
            folder: FolderStats(*entry.get("contents", {}).get(folder, ()))
            for folder in entry.get("folders", ())
        }

    def highest(self, name: str, column: str) -> int | None:
        """Return the maximum ordinal of a tracked column from the manifest, without scanning the table."""
        max_values = (stats.spans[column][1] for stats in self.contents(name).values())
        return max((value for value in max_values if value is not None), default=None)

    def folders(self, name: str, only: FolderPredicate | None = None) -> list[str]:
        """Return the folders that contain the table's current files."""
        if name not in self:
            raise LookupError(f"{self.root} holds no table {name!r}")
        return [
            f"{self.root}/{folder}"
            for folder, stats in self.contents(name).items()
            if not only or only(stats)
        ]

    def read(
        self,
        name: str,
        default: DataFrame | None = None,
        only: FolderPredicate | None = None,
    ) -> DataFrame:
        """Read the table, or return ``default`` if it doesn't exist. ``only`` filters the folders to scan."""
        if name not in self and default is not None:
            return default
        return self._load(name, self.folders(name, only))

    def _subfolders(self, folder: str) -> list[str]:
        return [
            name
            for name in Folder(self.spark, f"{self.root}/{folder}").names()
            if name[0] not in "._"
        ]

    def _load(self, name: str, paths: list[str]) -> DataFrame:
        entry = self._manifest["tables"][name]
        schema = StructType.fromJson(entry["schema"])
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.load(paths, entry["format"], schema, **entry["options"])


class Store(Snapshot):
    """The tables as of their latest commit. Uses a new scratch folder if no root is given."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(
            spark,
            root or new_scratch_path(spark, "output"),
            {"version": 0, "properties": {}, "tables": {}},
        )
        self._commits = Folder(spark, f"{self.root}/_commits")
        if manifest_files := [
            name for name in self._commits.names() if name.endswith(".json")
        ]:
            self._manifest = json.loads(self._commits.read_text(manifest_files[-1]))

    @contextmanager
    def commit(self, **properties: Any) -> Iterator["Commit"]:
        """Atomically commit all writes in the block if it completes successfully."""
        tables = dict(self._manifest["tables"])
        manifest = {
            "version": self.version + 1,
            "properties": {**self.properties, **properties},
            "tables": tables,
        }
        yield Commit(self.spark, self.root, manifest)
        self._commits.publish_text(
            f"{manifest['version']:08d}.json", json.dumps(manifest)
        )
        self._manifest = manifest

    def publish(
        self, name: str, df: DataFrame, storage: StorageFormat = PARQUET
    ) -> DataFrame:
        """Replace one table in its own commit and return the stored rows."""
        with self.commit() as commit:
            return commit.replace(name, df, storage)

    def obsolete_folders(self, name: str) -> list[str]:
        """List unreferenced folders from old or incomplete commits, for a retention job to delete while no job runs."""
        current = self.contents(name)
        parents = {name, *(folder.rpartition("/")[0] for folder in current)}
        candidates = (
            f"{parent}/{child}"
            for parent in parents
            for child in self._subfolders(parent)
        )
        return sorted(
            f"{self.root}/{path}"
            for path in candidates
            if path not in current and path not in parents
        )


class Commit(Snapshot):
    """A store's pending next version. Writes execute eagerly and, except for ``export``, return the written rows."""

    def export(self, name: str, df: DataFrame, storage: StorageFormat) -> None:
        """Replace a table intended for an external system, without reading its files back."""
        folder = f"{name}/v{self.version}-{uuid4().hex[:8]}"
        path = f"{self.root}/{folder}"
        df.write.options(**storage.options).save(
            path, storage.format, partitionBy=storage.partition_by
        )
        self._manifest["tables"][name] = {
            "folders": [folder],
            "format": storage.format,
            "options": dict(storage.options),
            "schema": df.schema.jsonValue(),
        }

    def replace(
        self, name: str, df: DataFrame, storage: StorageFormat = PARQUET
    ) -> DataFrame:
        self.export(name, df, storage)
        return self.read(name)

    def append(
        self,
        name: str,
        df: DataFrame,
        stats_columns: Sequence[str] = (),
        part: Column | None = None,
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Append rows and record min/max statistics for ``stats_columns``.

        Each value of the integer partition expression ``part`` gets its own folder, sorted by ``order``.
        """
        existing = self.contents(name)
        schema = df.schema
        observation = Observation()
        bounds = [
            agg(to_ordinal(df, column))
            for column in stats_columns
            for agg in (F.min, F.max)
        ]
        metrics = (
            expr.alias(f"note{index}")
            for index, expr in enumerate([F.count("*"), *bounds])
        )
        if part is None:
            self.export(name, df.observe(observation, *metrics), PARQUET)
            partitions = dict.fromkeys(self.contents(name))
        else:
            rebalanced = (
                df.withColumn(_PARTITION_COLUMN, part)
                .hint("rebalance", _PARTITION_COLUMN)
                .observe(observation, *metrics)
            )
            self.export(
                name,
                rebalanced.sortWithinPartitions(_PARTITION_COLUMN, *order),
                StorageFormat(partition_by=_PARTITION_COLUMN),
            )
            (folder,) = self.contents(name)
            partitions = {
                f"{folder}/{child}": int(child.removeprefix(f"{_PARTITION_COLUMN}="))
                for child in self._subfolders(folder)
            }

        count, *values = (
            observation.get[f"note{index}"] for index in range(1 + len(bounds))
        )
        ranges = dict(zip(stats_columns, zip(values[::2], values[1::2])))
        added = {
            folder: FolderStats(partition, -(-count // len(partitions)), ranges)
            for folder, partition in partitions.items()
            if count
        }
        self._list(name, existing | added, schema=schema.jsonValue())
        return self._load(name, [f"{self.root}/{folder}" for folder in added])

    def replace_all(
        self, tables: Mapping[str, DataFrame], storage: StorageFormat = PARQUET
    ) -> dict[str, DataFrame]:
        """Replace several independent tables, writing them concurrently."""
        writes = (
            partial(self.replace, name, df, storage) for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def take_out(self, name: str, only: FolderPredicate) -> DataFrame:
        """Remove the matching folders from the manifest and return their rows. The files are not deleted."""
        removed = self.read(name, only=only)
        self._list(
            name,
            {
                folder: stats
                for folder, stats in self.contents(name).items()
                if not only(stats)
            },
        )
        return removed

    def merge(self, name: str, folders: Mapping[str, FolderStats]) -> None:
        """Compact appended folders into one per partition. They must be all partitioned or all unpartitioned."""
        df = self._load(name, [f"{self.root}/{folder}" for folder in folders])
        first_stats = next(iter(folders.values()))
        partition = regexp_extract(
            "_metadata.file_path", rf"{_PARTITION_COLUMN}=(-?\d+)/[^/]*$", 1
        ).cast("bigint")
        self._list(
            name,
            {
                folder: stats
                for folder, stats in self.contents(name).items()
                if folder not in folders
            },
        )
        self.append(
            name,
            df,
            [*first_stats.spans],
            None if first_stats.part is None else partition,
            order=[*first_stats.spans],
        )

    def drop(self, name: str) -> None:
        self._manifest["tables"].pop(name, None)

    def _list(
        self, name: str, contents: dict[str, FolderStats], **metadata: Any
    ) -> None:
        tables = self._manifest["tables"]
        tables[name] = {
            **tables[name],
            "folders": list(contents),
            "contents": contents,
            **metadata,
        }
