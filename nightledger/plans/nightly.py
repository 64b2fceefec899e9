"""Nightly job that loads delivered files and source system tables and builds the fraud report."""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from nightledger.errors import DeliveryError, MissingInputError, ValueTooLongError
from nightledger.fraud.report import (
    BLACKLIST_TABLE,
    REPORT_TABLE,
    Screening,
    write_report,
)
from nightledger.functions.text import overlong_column
from nightledger.operators.frames import create_small_df, union_all
from nightledger.plans import file_loads
from nightledger.plans.dimension_loads import SharedExtract
from nightledger.plans.fact_loads import FACT_TABLE
from nightledger.plans.marks import advance_load_watermarks
from nightledger.schemas import DIMENSIONS
from nightledger.session import run_concurrently
from nightledger.sources.delivery import Delivery
from nightledger.sources.drop_folder import DropFolder
from nightledger.sources.file_names import BLACKLIST, KINDS, TERMINALS, TRANSACTIONS
from nightledger.sources.tables import Tables
from nightledger.sources.workbooks import BLACKLIST_SHEET
from nightledger.storage.warehouse import Release, Snapshot, Warehouse

log = logging.getLogger(__name__)

# Release metadata key for the business date of the delivery in the fact tables and the terminal dimension.
BUSINESS_DATE_KEY = "business_date"
MAX_CONCURRENT_DAYS = 7

SNAPSHOT_COUNT_COLUMNS = {
    BLACKLIST_TABLE: "blacklist_entries",
    "dim_terminals": "terminals",
}


def get_run_time(business_date: date) -> datetime:
    """Return midnight at the end of the business date. It sets the report date regardless of when the job runs."""
    return datetime.combine(business_date + timedelta(days=1), time())


@dataclass(frozen=True)
class RunOutcome:
    """The result of one day's run and the warehouse snapshot visible to readers afterwards."""

    day: date
    error: DeliveryError | None
    visible: Snapshot

    @property
    def status(self) -> str:
        if self.error is None:
            return "published"
        return (
            "missing_input" if isinstance(self.error, MissingInputError) else "refused"
        )

    @property
    def visible_date(self) -> date | None:
        iso_date = self.visible.notes.get(BUSINESS_DATE_KEY)
        return date.fromisoformat(iso_date) if iso_date else None


def publish_in_date_order(
    drop: DropFolder,
    warehouse: Warehouse,
    days: Iterable[date] | None,
    load_day: Callable[[Release, Delivery, date], None],
    kinds: Collection[str] = KINDS,
) -> list[RunOutcome]:
    """Load each day's files of the given kinds into a separate release, then publish it and archive the files.

    Loads don't depend on earlier days, so several run concurrently. Releases are published sequentially.
    """

    def try_load_day(day: date, delivery: Delivery) -> Release | DeliveryError:
        release = warehouse.draft()
        release.notes[BUSINESS_DATE_KEY] = day.isoformat()
        try:
            load_day(release, delivery, day)
        except DeliveryError as error:
            return error
        return release

    outcomes = []
    deliveries = drop.deliveries_of(
        filter(None, drop.waiting().of_kind(*kinds).by_day()) if days is None else days
    )
    for batch in batched(
        ((day, files.of_kind(*kinds)) for day, files in deliveries.items()),
        MAX_CONCURRENT_DAYS,
    ):
        results = run_concurrently(
            warehouse.spark, *(partial(try_load_day, *entry) for entry in batch)
        )
        for (day, delivery), result in zip(batch, results, strict=True):
            if isinstance(result, DeliveryError):
                log.warning("delivery of %s was not loaded: %s", day, result)
                outcomes.append(RunOutcome(day, result, warehouse.snapshot()))
                continue
            warehouse.publish(result, overrule=True)
            outcomes.append(RunOutcome(day, None, warehouse.snapshot()))
            drop.archive(delivery)
            log.info("delivery of %s was published and archived", day)
    return outcomes


def _build_sheet_loaders(
    release: Release, delivery: Delivery, keep_blanks: bool
) -> list[Callable[[], DataFrame]]:
    """Build the blacklist and terminal loaders. Always strict, as a skipped workbook would silently hide findings."""
    read_options = {"strict": True, "keep_blanks": keep_blanks}
    return [
        lambda: file_loads.replace_blacklist(
            release, delivery.workbooks(BLACKLIST), **read_options
        ),
        lambda: file_loads.replace_terminals(
            release, delivery.workbooks(TERMINALS), **read_options
        ),
    ]


def _validate_text_lengths(release: Release) -> None:
    widths = {dimension.table: dimension.widths for dimension in DIMENSIONS} | {
        BLACKLIST_TABLE: BLACKLIST_SHEET.widths
    }
    length_checks = (
        release.read(table).select(
            lit(table).alias("table"), overlong_column(limits).alias("column")
        )
        for table, limits in widths.items()
    )
    if (
        violation := union_all(length_checks)
        .dropna()
        .orderBy("table", "column")
        .first()
    ):
        raise ValueTooLongError(*violation)


def run_nights(
    drop: DropFolder,
    warehouse: Warehouse,
    source: Tables,
    days: Iterable[date] | None = None,
    strict: bool = False,
    keep_blanks: bool = False,
) -> list[RunOutcome]:
    """Reload the warehouse, write the fraud report and archive the files for each day (default: all pending days).

    Every table is overwritten, except that the report and quarantine tables keep their other date partitions. All
    are published atomically with the updated watermarks. A day that fails with a `DeliveryError`, such as a missing
    input or an unreadable workbook, changes nothing and doesn't block other days. `strict` also fails a day on
    malformed lines (otherwise quarantined) and values too long for their column. `keep_blanks` keeps blank sheet rows.
    """
    shared_extract = SharedExtract(source, warehouse)

    def load_day(release: Release, delivery: Delivery, day: date) -> None:
        delivery.require(KINDS, day)
        report_date = get_run_time(day).date()
        card_holders, *_ = run_concurrently(
            release.spark,
            lambda: shared_extract.reload(release, get_run_time(day)),
            lambda: file_loads.replace_transactions(release, delivery, strict),
            *_build_sheet_loaders(release, delivery, keep_blanks),
        )
        if strict:
            _validate_text_lengths(release)
        screening = replace(Screening.of(release), holders=card_holders)
        run_concurrently(
            release.spark,
            lambda: write_report(
                release, screening.report_of_one_night(report_date), [report_date]
            ),
            lambda: advance_load_watermarks(release),
        )

    return publish_in_date_order(drop, warehouse, days, load_day)


def run_night(
    drop: DropFolder,
    warehouse: Warehouse,
    business_date: date,
    source: Tables,
    **options: bool,
) -> DataFrame:
    """Call `run_nights` for one day and return its fraud report. Raise the `DeliveryError` if the load fails."""
    [outcome] = run_nights(drop, warehouse, source, [business_date], **options)
    if outcome.error:
        raise outcome.error
    return outcome.visible.read(REPORT_TABLE, [get_run_time(business_date).date()])


def with_visible_row_counts(
    days: DataFrame, outcomes: list[RunOutcome], count_columns: Mapping[str, str]
) -> DataFrame:
    """Add each table's row count as of `visible_date`. `count_columns` maps table names to output column names."""
    snapshots = {
        outcome.visible_date: outcome.visible
        for outcome in outcomes
        if outcome.visible_date
    }
    tagged_dfs = [
        create_small_df(days.sparkSession, [], "visible_date date, counted_as string")
    ] + [
        snapshot.read(table).select(
            lit(day).alias("visible_date"), lit(name).alias("counted_as")
        )
        for day, snapshot in snapshots.items()
        for table, name in count_columns.items()
    ]
    count_exprs = (
        count_if(col("counted_as") == name).alias(name)
        for name in count_columns.values()
    )
    joined_df = days.join(
        union_all(tagged_dfs).groupBy("visible_date").agg(*count_exprs),
        "visible_date",
        "left",
    )
    return joined_df.select(*days.columns, *count_columns.values()).fillna(0)


def _build_load_log(
    spark: SparkSession,
    outcomes: list[RunOutcome],
    malformed_counts: Mapping[date, int],
) -> DataFrame:
    log_df = create_small_df(
        spark,
        [
            (o.day, o.status, malformed_counts.get(o.day, 0), o.visible_date)
            for o in outcomes
        ],
        "file_date date, status string, malformed_lines bigint, visible_date date",
    )
    return with_visible_row_counts(
        log_df, outcomes, {FACT_TABLE: "transactions"} | SNAPSHOT_COUNT_COLUMNS
    )


def load_complete_days(
    drop: DropFolder,
    warehouse: Warehouse,
    days: Iterable[date] | None = None,
    keep_blanks: bool = False,
) -> DataFrame:
    """Overwrite both fact tables and the terminal dimension with each valid delivery in order, and archive it.

    A day with a missing input, a malformed line or an unreadable workbook is rejected and its files stay in place.
    Return one row per day: its `status`, its `malformed_lines`, and the date and row counts visible afterwards.
    """
    malformed_counts = {}

    def load_day(release: Release, delivery: Delivery, day: date) -> None:
        parsed_lines = parse_error = None
        # Validate the lines even if a workbook is missing, so both problems can be reported upstream at once.
        if delivery.of_kind(TRANSACTIONS):
            parsed_lines = file_loads.stage_transaction_files(release, delivery)
            parse_error = file_loads.find_malformed(parsed_lines)
            malformed_counts[day] = parse_error.count if parse_error else 0
        delivery.require(KINDS, day)
        if parse_error:
            raise parse_error
        sheet_loaders = _build_sheet_loaders(release, delivery, keep_blanks)
        run_concurrently(
            release.spark,
            lambda: file_loads.replace_fact(release, parsed_lines),
            *sheet_loaders,
        )

    return _build_load_log(
        warehouse.spark,
        publish_in_date_order(drop, warehouse, days, load_day),
        malformed_counts,
    )
