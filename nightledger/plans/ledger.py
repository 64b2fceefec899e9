"""Ledger of loaded files. Each file's name, date and digest are published atomically with its rows.

Later runs use the ledger to skip files that are already loaded and to detect files whose content has changed.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nightledger.errors import ChangedFileError
from nightledger.operators.skew import lookup_join
from nightledger.sources.delivery import Delivery
from nightledger.sources.drop_folder import DropFolder
from nightledger.storage.warehouse import Release, Snapshot

log = logging.getLogger(__name__)

LEDGER_TABLE = "loaded_files"
LINE_HASH = "xxhash64(line_no, line) as line_hash"
_FILE = ["file_name", "file_date"]
_MAX_LISTED_FILES = 100


def record_loaded_files(release: Release, digests: DataFrame) -> None:
    """Append each loaded file's name, date and digest to the ledger."""
    release.append(LEDGER_TABLE, digests.select(*_FILE, "digest"))


def compute_file_digests(lines: DataFrame) -> DataFrame:
    """Compute one `digest` per file. `lines` must include the `LINE_HASH` column."""
    return lines.groupBy(*_FILE).agg(
        expr("count(*) || ' lines, xxhash64 ' || hex(bit_xor(line_hash)) as digest")
    )


def filter_unloaded_lines(snapshot: Snapshot, lines: DataFrame) -> DataFrame:
    """Return the lines of files not yet in the ledger. Raise `ChangedFileError` if a loaded file has changed."""
    if LEDGER_TABLE not in snapshot:
        return lines
    ledger_df = snapshot.read(LEDGER_TABLE)
    loaded_files = compute_file_digests(lines.selectExpr(*_FILE, LINE_HASH)).join(
        ledger_df, _FILE, "left_semi"
    )
    if changed_files := loaded_files.join(
        ledger_df, [*_FILE, "digest"], "left_anti"
    ).take(_MAX_LISTED_FILES):
        raise ChangedFileError(file.file_name for file in changed_files)
    return lookup_join(lines, ledger_df.select(*_FILE), _FILE, "left_anti")


def _get_loaded_digests(snapshot: Snapshot, delivery: Delivery) -> dict[tuple, str]:
    if LEDGER_TABLE not in snapshot or not delivery:
        return {}
    ledger_df = snapshot.read(LEDGER_TABLE)
    files_df = delivery.listing()
    matched_df = ledger_df.join(
        files_df,
        [ledger_df[name].eqNullSafe(files_df[name]) for name in _FILE],
        "left_semi",
    )
    return {(name, day): digest for name, day, digest in matched_df.collect()}


def filter_unloaded_files(snapshot: Snapshot, delivery: Delivery) -> Delivery:
    """Return the delivery's files that are not yet in the ledger, matched and deduplicated by name and date."""
    loaded_digests = _get_loaded_digests(snapshot, delivery)
    files = {(file.name, file.day): file for file in delivery}
    return Delivery(
        delivery.spark,
        tuple(
            file for file_key, file in files.items() if file_key not in loaded_digests
        ),
    )


def archive_loaded(
    drop_folder: DropFolder, snapshot: Snapshot, delivery: Delivery
) -> None:
    """Archive files whose digest matches their ledger entry.

    Files with a different digest stay in the drop folder and are reported in a `ChangedFileError` afterwards.
    """
    loaded_digests = _get_loaded_digests(snapshot, delivery)
    if loaded_files := delivery.where(
        lambda file: (file.name, file.day) in loaded_digests
    ):
        changed_paths = {
            path
            for name, day, path, digest in loaded_files.digests().collect()
            if digest != loaded_digests[name, day]
        }
        drop_folder.archive(
            loaded_files.where(lambda file: file.path not in changed_paths)
        )
        if changed_paths:
            raise ChangedFileError(changed_paths)


def archive_loaded_or_log(
    drop_folder: DropFolder, snapshot: Snapshot, delivery: Delivery
) -> None:
    """Call `archive_loaded` and log any `ChangedFileError` so that a streaming query keeps running.

    The error is logged after each batch until the changed files are removed.
    """
    try:
        archive_loaded(drop_folder, snapshot, delivery)
    except ChangedFileError as error:
        log.error("%s", error)
