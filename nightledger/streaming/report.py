"""Streaming version of the full fraud report job.

A day's report is built as soon as it has transactions, using the latest blacklist and terminal snapshots as of that
day, and rebuilt whenever a file changes any of the three inputs. Once all its files have arrived, in any order, the
report matches the nightly job's output. Transactions from other days are never read.

An unreadable workbook is quarantined in the drop folder. Until it is replaced or removed, the snapshot it belongs to
is ignored and the previous snapshot stays in effect. The source is extracted once for each new business day.
"""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, regexp_extract

from nightledger.errors import UnreadableWorkbookError
from nightledger.fraud.holders import Holders
from nightledger.fraud.report import BLACKLIST_TABLE, Screening, write_report
from nightledger.operators.frames import create_small_df
from nightledger.plans.dimension_loads import (
    reload_source_dimensions,
    with_null_audit_times,
)
from nightledger.plans.fact_loads import FACT_TABLE, append_parsed
from nightledger.plans.file_loads import stage_transaction_files
from nightledger.plans.ledger import (
    LEDGER_TABLE,
    archive_loaded_or_log,
    record_loaded_files,
    filter_unloaded_files,
)
from nightledger.plans.nightly import get_run_time
from nightledger.schemas import SCHEMAS, TERMINALS
from nightledger.session import run_concurrently
from nightledger.sources.delivery import DeliveredFile, Delivery, encoded_place
from nightledger.sources.drop_folder import DropFolder
from nightledger.sources.file_names import KINDS, TRANSACTIONS
from nightledger.sources.tables import Tables
from nightledger.sources.workbooks import (
    BLACKLIST_SHEET,
    TERMINALS_SHEET,
    SheetSpec,
    read_sheets,
    sheet_rows,
)
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Release, Snapshot, Warehouse
from nightledger.streaming.job import StreamJob

log = logging.getLogger(__name__)

# These tables retain every snapshot, partitioned by file date.
_SNAPSHOT_TABLES = {
    BLACKLIST_SHEET.kind: "blacklist_rows",
    TERMINALS_SHEET.kind: "terminal_rows",
}
QUARANTINED_WORKBOOKS_TABLE = "held_workbooks"
_QUARANTINED_WORKBOOKS_SCHEMA = (
    "place string, kind string, file_date date, problem string"
)
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class _DeliveryCalendar:
    """Resolves the snapshots in effect on each day from the file kinds and dates recorded in the ledger."""

    def __init__(self, warehouse: Snapshot, quarantined: Iterable[DeliveredFile]):
        self._warehouse = warehouse
        kind = regexp_extract("file_name", f"^({'|'.join(KINDS)})", 1)
        ledger_entries = (
            warehouse.read(LEDGER_TABLE)
            .select(kind, "file_date")
            .dropna()
            .distinct()
            .collect()
        )
        self._loaded = set(map(tuple, ledger_entries)) - {
            (file.kind, file.day) for file in quarantined
        }

    def days_affected_by(self, changes: set[tuple[str, date]]) -> list[date]:
        """Return the days to which a changed (kind, date) delivery applies, or would apply if not quarantined."""

        def applies_to_day(kind: str, delivery_date: date, day: date) -> bool:
            return (self._latest(kind, day) or date.min) <= delivery_date <= day

        days = sorted(day for kind, day in self._loaded if kind == TRANSACTIONS)
        return [
            day
            for day in days
            if any(applies_to_day(*change, day) for change in changes)
        ]

    def in_force(self, kind: str, days: list[date]) -> DataFrame:
        """Return the snapshot rows in effect on each day, with `file_date` set to that day."""
        spark = self._warehouse.spark
        table = _SNAPSHOT_TABLES[kind]
        if table not in self._warehouse:
            return create_small_df(spark, [], SCHEMAS[table])
        snapshot_dates = {day: self._latest(kind, day) for day in days}
        snapshots_df = self._warehouse.read(
            table, snapshot_dates.values()
        ).withColumnRenamed("file_date", "delivered")
        # Small enough to broadcast: one row per day.
        calendar_df = broadcast(
            create_small_df(
                spark, snapshot_dates.items(), "file_date date, delivered date"
            )
        )
        return snapshots_df.join(calendar_df, "delivered")

    def _latest(self, target_kind: str, as_of: date) -> date | None:
        return max(
            (day for kind, day in self._loaded if kind == target_kind and day <= as_of),
            default=None,
        )


def _store_sheets(
    release: Release, delivery: Delivery, sheet: SheetSpec, keep_blanks: bool
) -> dict[DeliveredFile, str]:
    """Append sheet rows to their snapshot table and return the error message for each unreadable workbook."""
    if not (workbook_files := delivery.of_kind(sheet.kind)):
        return {}
    sheets_df = materialize(
        read_sheets(workbook_files.workbooks(sheet.kind), sheet, keep_blanks), "sheets"
    )
    release.append(_SNAPSHOT_TABLES[sheet.kind], sheet_rows(sheets_df), "file_date")
    files = {(file.name, file.day): file for file in workbook_files}
    errors = (
        sheets_df.where("problem is not null")
        .select("file_name", "file_date", "problem")
        .collect()
    )
    return {files[name, day]: error for name, day, error in errors}


def _store_workbooks(
    release: Release, delivery: Delivery, keep_blanks: bool
) -> dict[DeliveredFile, str]:
    """Load the blacklist and terminal workbooks and return the quarantined files with their error messages."""
    blacklist_errors, terminal_errors = run_concurrently(
        release.spark,
        lambda: _store_sheets(release, delivery, BLACKLIST_SHEET, keep_blanks),
        lambda: _store_sheets(release, delivery, TERMINALS_SHEET, keep_blanks),
    )
    if quarantined := blacklist_errors | terminal_errors:
        log.error(
            "%s",
            UnreadableWorkbookError(
                {file.path: error for file, error in quarantined.items()}
            ),
        )
    if quarantined or QUARANTINED_WORKBOOKS_TABLE in release:
        rows = [
            (file.place, file.kind, file.day, error)
            for file, error in quarantined.items()
        ]
        release.replace(
            QUARANTINED_WORKBOOKS_TABLE,
            create_small_df(release.spark, rows, _QUARANTINED_WORKBOOKS_SCHEMA),
        )
    return quarantined


def _store_transactions(release: Release, delivery: Delivery) -> None:
    if files := delivery.of_kind(TRANSACTIONS):
        append_parsed(
            release,
            stage_transaction_files(release, files),
            files.digests(),
            layout="file_date",
        )


def _days_without_files(warehouse: Snapshot, days: set[date]) -> set[date]:
    loaded_dates_df = warehouse.read_as(LEDGER_TABLE, "file_date date").where(
        col("file_date").isin(days)
    )
    return days.difference(day for (day,) in loaded_dates_df.distinct().collect())


def _rebuild_report(
    release: Release, calendar: _DeliveryCalendar, days: list[date]
) -> None:
    if days:
        blacklist_df, terminals_df = (
            calendar.in_force(kind, days) for kind in _SNAPSHOT_TABLES
        )
        screening = Screening(
            release.read(FACT_TABLE, days),
            blacklist_df,
            terminals_df,
            Holders.of(release),
        )
        write_report(
            release,
            screening.reports_on_snapshots(),
            [get_run_time(day).date() for day in days],
        )


def _ingest_delivery(
    release: Release,
    delivery: Delivery,
    changes: set[tuple[str, date]],
    source: Tables,
    keep_blanks: bool,
) -> None:
    release.require_layout(FACT_TABLE, "file_date")
    new_days = _days_without_files(release, {day for _, day in changes})
    quarantined, *_ = run_concurrently(
        release.spark,
        lambda: _store_workbooks(release, delivery, keep_blanks),
        lambda: _store_transactions(release, delivery),
        lambda: new_days
        and reload_source_dimensions(release, source, get_run_time(max(new_days))),
    )
    record_loaded_files(
        release, delivery.of_kind(*_SNAPSHOT_TABLES).without(quarantined).digests()
    )
    calendar = _DeliveryCalendar(release, quarantined)
    blacklist_df, terminals_df = (
        calendar.in_force(kind, [date.max]) for kind in _SNAPSHOT_TABLES
    )
    run_concurrently(
        release.spark,
        lambda: _rebuild_report(release, calendar, calendar.days_affected_by(changes)),
        lambda: release.replace(
            BLACKLIST_TABLE, blacklist_df.select("passport_num", "entry_dt")
        ),
        lambda: release.replace(
            TERMINALS.table,
            with_null_audit_times(terminals_df).select(*TERMINALS.columns),
        ),
    )


def continuous_report(
    drop: DropFolder, source: Tables, warehouse: Warehouse, keep_blanks: bool = False
) -> StreamJob:
    """Load all three kinds of files as they arrive, refresh the dimensions, update the report, and archive the files.

    If `keep_blanks` is set, blank sheet rows and empty strings are loaded as is.
    """

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        quarantined = release.read_as(
            QUARANTINED_WORKBOOKS_TABLE, _QUARANTINED_WORKBOOKS_SCHEMA
        ).collect()
        new_files = filter_unloaded_files(
            release, drop.landed(batch_df, KINDS, (row.place for row in quarantined))
        )
        for file in new_files.where(lambda file: file.day is None):
            log.warning(
                "%s belongs to no business day and stays in the drop folder", file.path
            )
        delivery = new_files.where(lambda file: file.day is not None)
        if changes := {(file.kind, file.day) for file in delivery} | {
            (row.kind, row.file_date) for row in quarantined
        }:
            _ingest_delivery(release, delivery, changes, source, keep_blanks)

    def archive_files(batch_df: DataFrame) -> None:
        archive_loaded_or_log(drop, warehouse.snapshot(), drop.waiting())

    # Stream only the file names. Each kind is then read by its own loader, with large text files read in splits.
    files_df = drop.watch("binaryFile", _FILE_SCHEMA, KINDS).select(encoded_place())
    return StreamJob(
        "report", files_df, warehouse, process_batch, afterwards=archive_files
    )
