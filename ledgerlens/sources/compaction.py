"""Compaction of the small folders created by frequent appends.

Only consecutive folders within a partition are merged, up to a size limit. This preserves partition
pruning and time-based data skipping, and a full folder is never rewritten.
"""

from collections import defaultdict
from collections.abc import Iterator

from ledgerlens.sources.store import Commit, FolderStats, Snapshot

# Approximate maximum row count of a compacted folder.
TARGET_FOLDER_ROWS = 250_000

FolderStatsByPath = dict[str, FolderStats]


def compact(commit: Commit, target_rows: int = TARGET_FOLDER_ROWS) -> None:
    """Compact every table's small folders. Rows are unchanged, and old files are retained for existing readers."""
    for name, folders in plan_compactions(commit, target_rows):
        commit.merge(name, folders)


def plan_compactions(
    snapshot: Snapshot, target_rows: int
) -> list[tuple[str, FolderStatsByPath]]:
    """Return the required writes as (table name, folders) pairs. Each merges at most one group per partition."""
    compactions = defaultdict(dict)
    for name in snapshot:
        folders_by_partition = defaultdict(dict)
        for folder, stats in snapshot.contents(name).items():
            # A folder written by a table overwrite has no row count and may be of any size.
            if stats.rows:
                folders_by_partition[stats.part][folder] = stats
        for partition, folders in folders_by_partition.items():
            for index, group in enumerate(
                group for group in _runs(folders, target_rows) if len(group) > 1
            ):
                compactions[name, partition is None, index] |= group
    return [(name, folders) for (name, *_), folders in compactions.items()]


def _runs(folders: FolderStatsByPath, target_rows: int) -> Iterator[FolderStatsByPath]:
    group, row_count = {}, 0
    for folder, stats in folders.items():
        if row_count + stats.rows > target_rows:
            yield group
            group, row_count = {}, 0
        group[folder] = stats
        row_count += stats.rows
    yield group
