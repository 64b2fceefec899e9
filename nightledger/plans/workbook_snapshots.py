"""Publish each day's blacklist and terminal snapshots only if all their workbooks pass validation."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, when

from nightledger.errors import UnreadableWorkbookError
from nightledger.functions.text import trim_to_widths, overlong_column
from nightledger.operators.frames import create_small_df, union_all
from nightledger.plans.file_loads import store_blacklist, store_terminals
from nightledger.plans.marks import advance_load_watermarks
from nightledger.plans.nightly import (
    SNAPSHOT_COUNT_COLUMNS,
    publish_in_date_order,
    with_visible_row_counts,
)
from nightledger.schemas import TERMINALS
from nightledger.session import run_concurrently
from nightledger.sources.delivery import Delivery
from nightledger.sources.drop_folder import DropFolder
from nightledger.sources.workbooks import (
    BLACKLIST_SHEET,
    TERMINALS_SHEET,
    SheetSpec,
    read_sheets,
    sheet_rows,
)
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Release, Warehouse

_SHEETS = (BLACKLIST_SHEET, TERMINALS_SHEET)
_KINDS = tuple(sheet.kind for sheet in _SHEETS)
_FILE_STATUS_SCHEMA = (
    "file_name string, file_date date, verdict string, sheet_rows bigint"
)


def _stage_workbooks(
    release: Release, delivery: Delivery, sheet: SheetSpec
) -> tuple[DataFrame, DataFrame]:
    """Stage the workbooks of one kind, and return their rows and each file's validation status."""
    staged_df = release.replace(
        f"stg_{sheet.name}", read_sheets(delivery.workbooks(sheet.kind), sheet)
    )
    error_reason = coalesce(
        "problem", when(overlong_column(sheet.widths).isNotNull(), "overlong")
    )
    row_count = expr("count_if(problem is null) as sheet_rows")
    file_summary_df = staged_df.groupBy("file_name").agg(
        F.max(error_reason).alias("verdict"), row_count
    )
    file_status_df = (
        delivery.of_kind(sheet.kind)
        .listing()
        .join(file_summary_df, "file_name", "left")
    )
    file_status_df = materialize(
        file_status_df.fillna({"verdict": "ok", "sheet_rows": 0}), "verdicts"
    )
    return (
        sheet_rows(staged_df).withColumns(trim_to_widths(sheet.widths)),
        file_status_df,
    )


def publish_snapshots(drop_folder: DropFolder, warehouse: Warehouse) -> DataFrame:
    """For each pending day, overwrite the blacklist and terminals, advance the terminal watermark and archive the files.

    If a workbook kind is missing or a workbook fails validation (`unreadable`, `no_sheet` or `overlong`), the last
    valid snapshots are kept and that day's files are not archived. Returns one row per workbook: its `verdict`,
    `sheet_rows` and `day_status`, and the date and row counts of the snapshots visible to readers after that day.
    """
    spark = warehouse.spark
    file_status_dfs = [create_small_df(spark, [], _FILE_STATUS_SCHEMA)]

    def load_day(release: Release, delivery: Delivery, day: date) -> None:
        # Validate one kind even if the other is missing, so that both problems are reported to the senders at once.
        actions = (
            partial(_stage_workbooks, release, delivery, sheet)
            for sheet in _SHEETS
            if delivery.of_kind(sheet.kind)
        )
        sheet_dfs, new_status_dfs = zip(*run_concurrently(spark, *actions), strict=True)
        file_status_dfs.extend(new_status_dfs)
        delivery.require(_KINDS, day)
        if file_errors := dict(
            union_all(new_status_dfs)
            .where("verdict != 'ok'")
            .select("file_name", "verdict")
            .collect()
        ):
            raise UnreadableWorkbookError(file_errors)
        blacklist_df, terminals_df = sheet_dfs
        run_concurrently(
            spark,
            lambda: store_blacklist(release, blacklist_df),
            lambda: store_terminals(release, terminals_df),
            lambda: advance_load_watermarks(release, {TERMINALS: terminals_df}),
        )

    outcomes = publish_in_date_order(drop_folder, warehouse, None, load_day, _KINDS)
    day_statuses = [
        (outcome.day, outcome.status, outcome.visible_date) for outcome in outcomes
    ]
    days_df = create_small_df(
        spark, day_statuses, "file_date date, day_status string, visible_date date"
    )
    days_df = with_visible_row_counts(days_df, outcomes, SNAPSHOT_COUNT_COLUMNS)
    return (
        union_all(file_status_dfs)
        .join(days_df, "file_date")
        .select(*file_status_dfs[0].columns, *days_df.columns[1:])
    )
