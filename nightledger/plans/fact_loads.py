"""Incremental loads into the transaction fact table.

Every load publishes its fact rows, quarantined lines and file ledger entries atomically.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nightledger.functions.aggregates import sum_amount
from nightledger.functions.clock import to_calendar_date
from nightledger.operators.frames import max_per_key
from nightledger.operators.skew import lookup_join
from nightledger.plans import ledger
from nightledger.schemas import TRANSACTION_COLUMNS
from nightledger.session import run_concurrently
from nightledger.sources.file_names import TRANSACTIONS
from nightledger.sources.transaction_text import (
    IS_STAGED_DATA_LINE,
    malformed,
    parse_for_staging,
    filter_well_formed,
)
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Release, Warehouse

FACT_TABLE = "fact_transactions"
QUARANTINE_TABLE = "quarantined_lines"
STAGING_TABLE = "stg_transactions"


def with_business_date(transactions: DataFrame) -> DataFrame:
    """Add the `business_date` partition column: the transaction date, not the delivery date."""
    return transactions.withColumn("business_date", to_calendar_date("trans_date"))


def _stage_new_files(release: Release, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse and stage the new transaction files in `lines`. Return their data lines and file digests."""
    new_lines = ledger.filter_unloaded_lines(
        release, lines.where(f"startswith(file_name, '{TRANSACTIONS}')")
    )
    staged_df = release.replace(
        STAGING_TABLE, parse_for_staging(new_lines.selectExpr("*", ledger.LINE_HASH))
    )
    return staged_df.where(IS_STAGED_DATA_LINE), ledger.compute_file_digests(staged_df)


def append_parsed(
    release: Release,
    parsed_lines: DataFrame,
    digests: DataFrame,
    layout: str = "business_date",
) -> None:
    """Append valid lines to the fact table, quarantine malformed ones, and record the file digests in the ledger.

    `layout` is the partition column, used only if the fact table doesn't exist yet.
    """
    partition_by = None if FACT_TABLE in release else layout
    run_concurrently(
        release.spark,
        lambda: release.append(
            FACT_TABLE,
            with_business_date(filter_well_formed(parsed_lines)),
            partition_by,
        ),
        lambda: release.append(QUARANTINE_TABLE, malformed(parsed_lines), "file_date"),
        lambda: ledger.record_loaded_files(release, digests),
    )


def append_new_files(release: Release, lines: DataFrame) -> None:
    """Append the new files from a table of numbered lines without rewriting existing data files."""
    append_parsed(release, *_stage_new_files(release, lines))


def store_by_business_date(warehouse: Warehouse, history_df: DataFrame) -> None:
    """Seed the fact table with historical transactions if it doesn't exist. Seeded rows have a null `file_name`.

    An existing table must already be partitioned by `business_date`.
    """
    warehouse.snapshot().require_layout(FACT_TABLE, "business_date")
    if FACT_TABLE not in warehouse.snapshot():
        seed_df = with_business_date(
            history_df.selectExpr("string(null) as file_name", "*")
        )
        with warehouse.release() as release:
            release.replace(FACT_TABLE, seed_df, "business_date")


def business_day_totals(fact_df: DataFrame) -> DataFrame:
    """Return the seeded and appended row counts, total amount and latest file date for each business date."""
    return fact_df.groupBy("business_date").agg(
        expr("count_if(file_name is null) as old_rows"),
        expr("count(file_name) as added_rows"),
        sum_amount("amt").alias("amt_sum"),
        expr("max(file_date) as last_file_date"),
    )


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Keep the latest delivered row per `trans_id` and sum `copies`. All rows with a null ID are kept."""
    order_by = ["file_date", *TRANSACTION_COLUMNS[1:]]
    order_by += [
        name
        for name in transactions.columns
        if name not in ("trans_id", "copies", *order_by)
    ]
    keyed_df = transactions.where("trans_id is not null")
    latest_df = max_per_key(
        keyed_df, ["trans_id"], order_by, expr("sum(copies) as copies")
    )
    return transactions.where("trans_id is null").unionByName(latest_df)


def _affected_file_dates(existing_df: DataFrame, new_df: DataFrame) -> list[date]:
    """Return the file dates of the new rows and of existing rows with a matching `trans_id`."""
    new_ids = new_df.select("trans_id").dropna().distinct()
    matched_df = lookup_join(
        existing_df.select("trans_id", "file_date"), new_ids, "trans_id", "left_semi"
    )
    return [
        day
        for (day,) in matched_df.select("file_date")
        .union(new_df.select("file_date"))
        .distinct()
        .collect()
    ]


def _merge_by_id(release: Release, new_df: DataFrame) -> None:
    existing_df = release.read(FACT_TABLE)
    if "copies" not in existing_df.columns:
        combined_df = existing_df.unionByName(
            new_df.select(existing_df.columns)
        ).withColumn("copies", expr("1L"))
        release.replace(FACT_TABLE, deduplicate_transactions(combined_df), "file_date")
        return
    new_df = materialize(
        new_df.withColumn("copies", expr("1L")).select(existing_df.columns), "delivered"
    )
    if days := _affected_file_dates(existing_df, new_df):
        release.append(
            FACT_TABLE,
            deduplicate_transactions(release.read_with(FACT_TABLE, new_df, days)),
            "file_date",
            days,
        )


def merge_new_files(release: Release, lines: DataFrame) -> None:
    """Upsert the new files from a table of numbered lines into the fact table by transaction ID.

    The first merge rewrites the whole table to remove existing duplicates. Later merges scan its IDs and
    rewrite only the `file_date` partitions that gain or lose a row.
    """
    parsed_lines, digests = _stage_new_files(release, lines)
    run_concurrently(
        release.spark,
        lambda: _merge_by_id(
            release, with_business_date(filter_well_formed(parsed_lines))
        ),
        lambda: release.append(QUARANTINE_TABLE, malformed(parsed_lines), "file_date"),
        lambda: ledger.record_loaded_files(release, digests),
    )
