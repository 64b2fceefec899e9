"""Compaction and retention helpers for a warehouse with nightly appends."""

from collections import Counter

from nightledger.storage.folders import Folder
from nightledger.storage.warehouse import Warehouse, partition_of


def compact(warehouse: Warehouse, table: str) -> None:
    """Rewrite partitions that multiple runs have appended to, without changing the table's data."""
    with warehouse.release() as release:
        layout = release.layout(table)
        if layout.partition_by is None or layout.adopted:
            release.replace(table, release.read(table), layout.partition_by)
        elif fragmented := [
            value
            for value, count in Counter(map(partition_of, layout.folders)).items()
            if count > 1
        ]:
            release.append(
                table,
                release.read(table, fragmented),
                layout.partition_by,
                instead_of=fragmented,
            )


def find_superseded_folders(warehouse: Warehouse, keep: int) -> list[str]:
    """Return previously published data folders that none of the last `keep` releases references.

    Deletion is left to the caller's retention policy. Folders from in-progress runs are never included.
    """
    if keep < 1:
        raise ValueError("the latest release must be kept")
    latest_version = warehouse.snapshot().number
    root = Folder(warehouse.spark, warehouse.uri)
    last_referenced_by = {}
    for snapshot in map(warehouse.snapshot, range(1, latest_version + 1)):
        for table in snapshot.tables():
            last_referenced_by |= {
                f"{table}/{folder}": snapshot.number
                for folder in snapshot.layout(table).folders
            }
    superseded = sorted(
        folder
        for folder, version in last_referenced_by.items()
        if version <= latest_version - keep
    )
    return [f"{root.uri}/{folder}" for folder in superseded if root.exists(folder)]
