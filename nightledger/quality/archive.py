"""Checks that no delivered file was lost, changed or loaded twice."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nightledger.functions.aggregates import sum_amount
from nightledger.operators.frames import create_small_df
from nightledger.plans.fact_loads import FACT_TABLE, QUARANTINE_TABLE
from nightledger.plans.ledger import LEDGER_TABLE
from nightledger.sources.drop_folder import DropFolder
from nightledger.sources.file_moves import add_digests, list_folder
from nightledger.sources.file_names import ARCHIVE_SUFFIX, TRANSACTIONS, folder_date
from nightledger.storage.warehouse import Snapshot

_STORED_FILE_SCHEMA = (
    "file_name string, folder string, stored_name string, size_bytes bigint"
)


def _entries(uri: str, folder: str) -> Iterator[tuple]:
    file_sizes, subfolders = list_folder(uri)
    for name, size in file_sizes.items():
        yield (
            name.removesuffix(ARCHIVE_SUFFIX) if folder == "archive" else name
        ), folder, name, size, f"{uri}/{name}"
    for subfolder in filter(folder_date, subfolders):
        yield from _entries(f"{uri}/{subfolder}", folder)


def list_stored_files(drop_folder: DropFolder) -> DataFrame:
    """List all files in the drop folder and archive, including unrecognized ones, with original and current names."""
    entries = [
        *_entries(drop_folder.uri, "drop"),
        *_entries(drop_folder.archive_uri, "archive"),
    ]
    return create_small_df(
        drop_folder.spark, entries, f"{_STORED_FILE_SCHEMA}, uri string"
    )


def compute_checksums(drop_folder: DropFolder) -> DataFrame:
    """Compute the `sha256` of each file from `list_stored_files`. Tasks stream the files, so any size is supported."""
    return list_stored_files(drop_folder).mapInArrow(
        add_digests, f"{_STORED_FILE_SCHEMA}, sha256 string"
    )


def reconcile_files(drop_folder: DropFolder, snapshot: Snapshot) -> DataFrame:
    """Reconcile every transaction file found in the ledger, fact table, quarantine table or archive."""
    archived_df = list_stored_files(drop_folder).where(
        f"folder = 'archive' and startswith(file_name, '{TRANSACTIONS}')"
    )
    combined_df = archived_df.selectExpr(
        "file_name",
        "stored_name",
        "'archive' as place",
        "cast(null as decimal(18,2)) as amt",
    )
    for table, columns in {
        LEDGER_TABLE: [],
        FACT_TABLE: ["amt"],
        QUARANTINE_TABLE: [],
    }.items():
        if table in snapshot:
            table_df = snapshot.read(table).selectExpr(
                "file_name", f"'{table}' as place", *columns
            )
            combined_df = combined_df.unionByName(
                table_df.where("file_name is not null"), allowMissingColumns=True
            )
    return combined_df.groupBy("file_name").agg(
        expr(f"count_if(place = '{FACT_TABLE}') as loaded_rows"),
        sum_amount("amt").alias("amt_sum"),
        expr(f"count_if(place = '{QUARANTINE_TABLE}') as rejected_rows"),
        expr("max(stored_name) as archived_name"),
    )
