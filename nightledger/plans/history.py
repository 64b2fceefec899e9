"""Incremental job that retains history to detect fraud sequences spanning days and deliveries.

New transaction files are appended, every blacklist delivery is retained, and new keys are inserted into each
dimension; terminals come from the latest snapshot. The report covers the full history. All tables are published
atomically with the updated watermarks.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from nightledger.fraud.report import BLACKLIST_TABLE, Screening, write_report
from nightledger.operators.frames import filter_latest_delivery
from nightledger.plans.dimension_loads import add_new_keys, add_new_terminals
from nightledger.plans.fact_loads import append_new_files, append_parsed
from nightledger.plans.file_loads import stage_transaction_files, stage_sheets
from nightledger.plans.ledger import archive_loaded, filter_unloaded_files
from nightledger.plans.marks import advance_load_watermarks
from nightledger.schemas import SOURCE_DIMENSIONS
from nightledger.session import run_concurrently
from nightledger.sources.delivery import Delivery
from nightledger.sources.drop_folder import DropFolder
from nightledger.sources.file_names import KINDS
from nightledger.sources.tables import Tables
from nightledger.sources.workbooks import BLACKLIST_SHEET, TERMINALS_SHEET, SheetSpec
from nightledger.storage.warehouse import Release, Warehouse


def _append_and_report(
    release: Release, source: Tables, run_time: datetime, *file_loads: Callable
) -> DataFrame:
    dimension_loads = (
        partial(add_new_keys, release, source, dimension, run_time)
        for dimension in SOURCE_DIMENSIONS
    )
    run_concurrently(release.spark, *file_loads, *dimension_loads)
    report_df, _ = run_concurrently(
        release.spark,
        lambda: write_report(
            release, Screening.of(release).report(run_time.date()), [run_time.date()]
        ),
        lambda: advance_load_watermarks(release),
    )
    return report_df


def run_on_tables(
    warehouse: Warehouse, deliveries: Tables, source: Tables, run_time: datetime
) -> DataFrame:
    """Run the job on deliveries already stored as tables of lines and sheet rows. Return the fraud report."""
    with warehouse.release() as release:
        return _append_and_report(
            release,
            source,
            run_time,
            lambda: append_new_files(release, deliveries.read("transaction_lines")),
            lambda: release.replace_partitions(
                BLACKLIST_TABLE, deliveries.read("blacklist_rows"), "file_date"
            ),
            lambda: add_new_terminals(
                release, filter_latest_delivery(deliveries.read("terminal_rows"))
            ),
        )


def _run_on_delivery(
    release: Release, delivery: Delivery, source: Tables, run_time: datetime
) -> None:
    def stage_workbooks(files: Delivery, sheet: SheetSpec) -> DataFrame:
        return stage_sheets(release, files.workbooks(sheet.kind), sheet, strict=True)

    delivery.require(KINDS)
    *_, latest_terminals = delivery.of_kind(TERMINALS_SHEET.kind).by_day().values()
    _append_and_report(
        release,
        source,
        run_time,
        lambda: append_parsed(
            release, stage_transaction_files(release, delivery), delivery.digests()
        ),
        lambda: release.append(
            BLACKLIST_TABLE, stage_workbooks(delivery, BLACKLIST_SHEET), "file_date"
        ),
        lambda: add_new_terminals(
            release, stage_workbooks(latest_terminals, TERMINALS_SHEET)
        ),
    )


def run_on_files(
    drop_folder: DropFolder, warehouse: Warehouse, source: Tables, run_time: datetime
) -> None:
    """Run the job on all pending files and archive them. At least one file of each kind is required.

    An unreadable workbook fails the whole run. If the job stops between publishing and archiving, a restart only
    archives. Files modified since loading stay in place and raise `ChangedFileError` after the rest are processed.
    """
    pending_files = drop_folder.waiting()
    if delivery := filter_unloaded_files(warehouse.snapshot(), pending_files):
        with warehouse.release() as release:
            _run_on_delivery(release, delivery, source, run_time)
        drop_folder.archive(delivery)
    archive_loaded(drop_folder, warehouse.snapshot(), pending_files.without(delivery))
