"""Streaming transaction ingestion: exactly-once file loading and deduplication by transaction ID."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nightledger.operators.frames import nulls_last_sort_key
from nightledger.plans.fact_loads import append_parsed
from nightledger.plans.file_loads import stage_transaction_files
from nightledger.plans.ledger import archive_loaded_or_log, filter_unloaded_files
from nightledger.schemas import TRANSACTION_COLUMNS
from nightledger.sources.delivery import text_lines
from nightledger.sources.drop_folder import DropFolder
from nightledger.sources.file_names import TRANSACTIONS
from nightledger.sources.transaction_text import parse_scan, staged_data_lines
from nightledger.storage.folders import escape_glob
from nightledger.storage.warehouse import Release, Warehouse
from nightledger.streaming.job import StreamJob

UNIQUE_TRANSACTIONS_TABLE = "unique_transactions"


def transaction_intake(drop_folder: DropFolder, warehouse: Warehouse) -> StreamJob:
    """Load each incoming transaction file into the fact and quarantine tables, then archive it.

    The ledger of loaded files is shared with the batch load, so either can take over from the other. A file that is
    redelivered with different content stays in the drop folder and is logged as an error.
    """

    def process_batch(release: Release, staged_df: DataFrame) -> None:
        landed_files = drop_folder.landed(staged_df, [TRANSACTIONS])
        if not (new_files := filter_unloaded_files(release, landed_files)):
            return
        if any(escape_glob(file.uri) != file.uri for file in landed_files):
            # If any path contains a glob metacharacter, Spark's file stream reads the whole batch more than once.
            lines = stage_transaction_files(release, new_files)
        else:
            lines = staged_data_lines(staged_df, new_files)
        append_parsed(release, lines, new_files.digests())

    def archive_files(staged_df: DataFrame) -> None:
        archive_loaded_or_log(
            drop_folder,
            warehouse.snapshot(),
            drop_folder.waiting().of_kind(TRANSACTIONS),
        )

    raw_lines = text_lines(drop_folder.watch("text", "value string", [TRANSACTIONS]))
    return StreamJob(
        "intake",
        raw_lines,
        warehouse,
        process_batch,
        prepare=parse_scan,
        afterwards=archive_files,
    )


def unique_transactions(transactions: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Deduplicate by `trans_id`, appending the first row per ID and all rows with a null ID.

    `dropDuplicates` would shuffle all of an ID's duplicates in a batch to one task and keep an arbitrary one.
    Instead, Spark's state holds only a running count per ID. An ID is new if its count in the batch equals its
    running count, in which case the row that sorts first is kept.
    """
    sort_columns = ("file_date", *TRANSACTION_COLUMNS[1:])
    running_counts = (
        transactions.where("trans_id is not null")
        .groupBy("trans_id")
        .agg(expr("count(*) as so_far"))
    )

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        deduplicated_df = (
            batch_df.where("trans_id is not null")
            .groupBy("trans_id")
            .agg(
                expr(
                    f"min({nulls_last_sort_key(sort_columns)}) filter (where so_far is null) as first"
                ),
                expr("count_if(so_far is null) = max(so_far) as is_new"),
            )
            .where("is_new")
            .selectExpr("trans_id", *(f"first.{name}" for name in sort_columns))
        )
        null_id_df = batch_df.where("trans_id is null").select(
            *TRANSACTION_COLUMNS, "file_date"
        )
        release.append(
            UNIQUE_TRANSACTIONS_TABLE, null_id_df.unionByName(deduplicated_df)
        )

    rows_and_counts = transactions.unionByName(running_counts, allowMissingColumns=True)
    return StreamJob(
        UNIQUE_TRANSACTIONS_TABLE, rows_and_counts, warehouse, process_batch
    )
