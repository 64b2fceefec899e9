"""Stage and load delivered files: transaction text files, blacklist workbooks and terminal workbooks."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from nightledger.errors import MalformedLinesError, UnreadableWorkbookError
from nightledger.fraud.report import BLACKLIST_TABLE
from nightledger.plans.dimension_loads import with_null_audit_times
from nightledger.plans.fact_loads import (
    FACT_TABLE,
    QUARANTINE_TABLE,
    STAGING_TABLE,
    append_parsed,
    with_business_date,
)
from nightledger.plans.ledger import archive_loaded, filter_unloaded_files
from nightledger.schemas import TERMINALS
from nightledger.session import run_concurrently
from nightledger.sources.delivery import Delivery
from nightledger.sources.drop_folder import DropFolder
from nightledger.sources.file_names import TRANSACTIONS
from nightledger.sources.transaction_text import (
    malformed,
    parse_scan,
    staged_data_lines,
    filter_well_formed,
)
from nightledger.sources.workbooks import (
    BLACKLIST_SHEET,
    TERMINALS_SHEET,
    SheetSpec,
    read_sheets,
    find_sheet_errors,
    sheet_rows,
)
from nightledger.storage.warehouse import Release, Warehouse

log = logging.getLogger(__name__)

# Called after each stage of a day's load: "written", "published" and "archived".
ProgressCallback = Callable[[date | None, str], None]


def log_progress(day: date | None, stage: str) -> None:
    log.info("delivery of %s: %s", day or "no named day", stage)


def stage_transaction_files(release: Release, delivery: Delivery) -> DataFrame:
    """Overwrite the transaction staging table with a delivery's text files and return the parsed data lines."""
    delivery.require([TRANSACTIONS])
    files = delivery.of_kind(TRANSACTIONS).scannable()
    return staged_data_lines(
        release.replace(STAGING_TABLE, parse_scan(files.transaction_text())), files
    )


def find_malformed(parsed_lines: DataFrame) -> MalformedLinesError | None:
    """Return the error a strict load should raise for malformed lines, or None if all lines are valid."""
    count, first = (
        malformed(parsed_lines)
        .selectExpr("count(*)", "min(struct(file_name, line_no, reason))")
        .first()
    )
    return MalformedLinesError(count, *first) if count else None


def replace_fact(release: Release, parsed_lines: DataFrame) -> DataFrame:
    """Overwrite the transaction fact table with the well-formed lines."""
    return release.replace(
        FACT_TABLE,
        with_business_date(filter_well_formed(parsed_lines)),
        "business_date",
    )


def replace_transactions(
    release: Release, delivery: Delivery, strict: bool = False
) -> DataFrame:
    """Overwrite the fact table with a delivery's transactions. Quarantine malformed lines, or raise if `strict`."""
    parsed_lines = stage_transaction_files(release, delivery)
    if strict and (parse_error := find_malformed(parsed_lines)):
        raise parse_error
    days = delivery.of_kind(TRANSACTIONS).by_day()
    fact_df, _ = run_concurrently(
        release.spark,
        lambda: replace_fact(release, parsed_lines),
        lambda: release.append(
            QUARANTINE_TABLE, malformed(parsed_lines), "file_date", instead_of=days
        ),
    )
    return fact_df


def stage_sheets(
    release: Release,
    workbooks: DataFrame,
    sheet: SheetSpec,
    strict: bool = False,
    keep_blanks: bool = False,
) -> DataFrame:
    """Overwrite a sheet's staging table and return its rows.

    Unreadable workbooks are recorded in `unread_<sheet>_workbooks`, or raise `UnreadableWorkbookError` if `strict`.
    """
    staged_df = release.replace(
        f"stg_{sheet.name}", read_sheets(workbooks, sheet, keep_blanks)
    )
    if not strict:
        release.replace(f"unread_{sheet.name}_workbooks", find_sheet_errors(staged_df))
    elif errors := dict(find_sheet_errors(staged_df).collect()):
        raise UnreadableWorkbookError(errors)
    return sheet_rows(staged_df)


def store_blacklist(release: Release, staged_df: DataFrame) -> DataFrame:
    """Overwrite the blacklist fact table with staged sheet rows."""
    return release.replace(
        BLACKLIST_TABLE,
        staged_df.select("file_name", "row_no", "passport_num", "entry_dt"),
    )


def store_terminals(release: Release, staged_df: DataFrame) -> DataFrame:
    """Overwrite the terminal dimension with staged sheet rows."""
    return release.replace(
        TERMINALS.table, with_null_audit_times(staged_df).selectExpr(*TERMINALS.columns)
    )


def replace_blacklist(
    release: Release, workbooks: DataFrame, **read_options: bool
) -> DataFrame:
    """Overwrite the blacklist fact table from workbooks. See `stage_sheets` for the options."""
    return store_blacklist(
        release, stage_sheets(release, workbooks, BLACKLIST_SHEET, **read_options)
    )


def replace_terminals(
    release: Release, workbooks: DataFrame, **read_options: bool
) -> DataFrame:
    """Overwrite the terminal dimension from workbooks. Return the rows with their source file and row number."""
    staged_df = stage_sheets(release, workbooks, TERMINALS_SHEET, **read_options)
    store_terminals(release, staged_df)
    return staged_df.drop("file_date")


def load_waiting_days(
    drop: DropFolder, warehouse: Warehouse, progress: ProgressCallback = log_progress
) -> None:
    """Append pending transaction files to the fact table one day at a time, and archive them.

    The job is safe to restart at any point. Unpublished days are reloaded; files from published days are
    already in the ledger and are only archived. Files modified since loading stay in the drop folder and
    raise `ChangedFileError` after all other files have been processed.
    """
    pending_files = drop.waiting().of_kind(TRANSACTIONS)
    new_files = filter_unloaded_files(warehouse.snapshot(), pending_files)
    for day, delivery in new_files.by_day().items():
        with warehouse.release() as release:
            append_parsed(
                release, stage_transaction_files(release, delivery), delivery.digests()
            )
            progress(day, "written")
        progress(day, "published")
        drop.archive(delivery)
        progress(day, "archived")
    archive_loaded(drop, warehouse.snapshot(), pending_files.without(new_files))
