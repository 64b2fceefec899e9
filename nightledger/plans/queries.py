"""Load jobs that read from a directory of Parquet tables.

Each job publishes to `warehouse_dir`, or to a temporary warehouse if none is given. Tables missing from the
warehouse are initialized from `data_dir`, which is never modified.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from nightledger.fraud.holders import LINK_COLUMNS, Holders
from nightledger.operators import merge
from nightledger.operators.frames import filter_latest_delivery, union_all
from nightledger.plans import (
    dimension_loads,
    fact_loads,
    file_loads,
    history,
    marks,
    refresh,
    snapshots,
)
from nightledger.plans.opening import DEFAULT_RUN_TIME, open_warehouse
from nightledger.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    DIMENSIONS,
    SOURCE_DIMENSIONS,
    TERMINALS,
    Dimension,
)
from nightledger.session import run_concurrently
from nightledger.sources.source_system import extract
from nightledger.sources.tables import ParquetTables
from nightledger.sources.transaction_text import data_lines, malformed
from nightledger.sources.workbooks import repartition_workbooks
from nightledger.storage.scratch import materialize

_SOURCE_DIMENSION_TABLES = tuple(dimension.table for dimension in SOURCE_DIMENSIONS)


def daily_run_with_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load pending deliveries and new source keys into the warehouse, and report fraud over the full history."""
    table_names = (
        fact_loads.FACT_TABLE,
        *(dimension.table for dimension in DIMENSIONS),
    )
    tables, warehouse = open_warehouse(spark, data_dir, warehouse_dir, *table_names)
    return history.run_on_tables(warehouse, tables, tables, run_time)


def load_blacklist_workbooks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the raw blacklist workbooks and overwrite the blacklist fact table with their rows."""
    tables, warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    with warehouse.release() as release:
        return file_loads.replace_blacklist(
            release, repartition_workbooks(tables.read("workbook_files"))
        )


def load_terminal_workbooks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the raw terminal workbooks and overwrite the terminal dimension with their rows."""
    tables, warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    with warehouse.release() as release:
        return file_loads.replace_terminals(
            release, repartition_workbooks(tables.read("workbook_files"))
        )


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed transaction lines, each with its source location and rejection reason."""
    tables, warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    malformed_df = malformed(data_lines(tables.read("transaction_lines")))
    with warehouse.release() as release:
        return release.replace_partitions(
            fact_loads.QUARANTINE_TABLE, malformed_df, "file_date"
        ).drop("file_date")


def merge_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert pending deliveries into the fact table, so resent or corrected transactions are not duplicated."""
    tables, warehouse = open_warehouse(
        spark, data_dir, warehouse_dir, fact_loads.FACT_TABLE
    )
    with warehouse.release() as release:
        fact_loads.merge_new_files(release, tables.read("transaction_lines"))
    return warehouse.read(fact_loads.FACT_TABLE)


def append_transactions_by_day(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append pending deliveries to a fact table partitioned by business date, and return its daily totals."""
    tables, warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    fact_loads.store_by_business_date(warehouse, tables.read("fact_transactions"))
    with warehouse.release() as release:
        fact_loads.append_new_files(release, tables.read("transaction_lines"))
    return fact_loads.business_day_totals(warehouse.read(fact_loads.FACT_TABLE))


def _load_dimension(
    dimension: Dimension,
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    run_time: datetime,
) -> DataFrame:
    tables, warehouse = open_warehouse(spark, data_dir, warehouse_dir, dimension.table)
    with warehouse.release() as release:
        return dimension_loads.add_new_keys(release, tables, dimension, run_time)


def load_clients(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new source clients into the client dimension."""
    return _load_dimension(CLIENTS, spark, data_dir, warehouse_dir, DEFAULT_RUN_TIME)


def load_accounts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new source accounts into the account dimension."""
    return _load_dimension(ACCOUNTS, spark, data_dir, warehouse_dir, DEFAULT_RUN_TIME)


def load_cards(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Insert new source cards into the card dimension, stripping the padding from card numbers."""
    return _load_dimension(CARDS, spark, data_dir, warehouse_dir, run_time)


def load_terminals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert terminals with new ids into the terminal dimension, each from its earliest delivery."""
    tables, warehouse = open_warehouse(spark, data_dir, warehouse_dir, TERMINALS.table)
    with warehouse.release() as release:
        return dimension_loads.add_new_terminals(release, tables.read("terminal_rows"))


def reload_card_holders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Reload the three source dimensions and publish the card-to-holder lookup in the same release."""
    tables, warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    with warehouse.release() as release:
        dimension_loads.reload_source_dimensions(release, tables, run_time)
        return release.replace(
            "card_holders", Holders.of(release).links().selectExpr(*LINK_COLUMNS)
        )


def delete_missing_terminals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete terminals missing from the latest snapshot, if one exists, and return the remaining terminals."""
    tables, warehouse = open_warehouse(spark, data_dir, warehouse_dir, TERMINALS.table)
    delivered_df = tables.read("terminal_rows")
    if not delivered_df.isEmpty():
        with warehouse.release() as release:
            dimension_loads.delete_missing_keys(
                release, TERMINALS, filter_latest_delivery(delivered_df)
            )
    return warehouse.read(TERMINALS.table)


def delete_missing_source_keys(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete clients, accounts and cards that are no longer in the source, and return the deleted keys."""
    tables, warehouse = open_warehouse(
        spark, data_dir, warehouse_dir, *_SOURCE_DIMENSION_TABLES
    )
    with warehouse.release() as release:

        def apply_deletes(dimension: Dimension) -> DataFrame:
            deleted_df = dimension_loads.delete_missing_keys(
                release, dimension, extract(tables, dimension)
            )
            keys_df = deleted_df.selectExpr(
                f"'{dimension.table}' as dimension", f"{dimension.key} as key_value"
            )
            return keys_df.groupBy("dimension", "key_value").agg(
                expr("count(*) as deleted_rows")
            )

        return union_all(
            run_concurrently(
                spark,
                *(partial(apply_deletes, dimension) for dimension in SOURCE_DIMENSIONS),
            )
        )


def nightly_dimension_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Refresh all four dimensions: reject overlong rows, insert new keys, delete missing keys and advance watermarks."""
    tables, warehouse = open_warehouse(
        spark, data_dir, warehouse_dir, *(dimension.table for dimension in DIMENSIONS)
    )
    return refresh.refresh_dimensions(
        warehouse,
        tables,
        filter_latest_delivery(tables.read("terminal_rows")),
        run_time,
    )


def upsert_clients(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Insert new clients and update the names, passports and phones of existing ones."""
    tables, warehouse = open_warehouse(spark, data_dir, warehouse_dir, CLIENTS.table)
    with warehouse.release() as release:
        merged_df = merge.upsert(
            release.read(CLIENTS.table), extract(tables, CLIENTS), CLIENTS, run_time
        )
        merged_df = materialize(merged_df, "upserted")
        release.replace(CLIENTS.table, merged_df.drop("action"))
    return merged_df


def sync_accounts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Sync the account dimension with the source, one row per account, and return each with its merge action."""
    tables, warehouse = open_warehouse(spark, data_dir, warehouse_dir, ACCOUNTS.table)
    with warehouse.release() as release:
        target_df = release.read(ACCOUNTS.table)
        merged_df = materialize(
            merge.sync_dimension(
                target_df, extract(tables, ACCOUNTS), ACCOUNTS, run_time
            ),
            "mirrored",
        )
        retained_df = merged_df.where("action != 'deleted'").drop("action")
        release.replace(
            ACCOUNTS.table,
            retained_df.unionByName(target_df.where("account_num is null")),
        )
    return merged_df


def source_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys inserted, updated or deleted in the source since the dimensions were loaded."""
    tables = ParquetTables(spark, data_dir)

    def get_changes(dimension: Dimension) -> DataFrame:
        changes_df = merge.find_changed_keys(
            tables.read(dimension.table), extract(tables, dimension), dimension
        )
        return changes_df.selectExpr(f"'{dimension.table}' as dimension", "*")

    return union_all(map(get_changes, SOURCE_DIMENSIONS))


def advance_high_water_marks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage all four dimensions and advance their watermarks in the control table."""
    tables, warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    with warehouse.release() as release:
        marks.stage_all_dimensions(release, tables, tables.read("terminal_rows"))
        return marks.advance_load_watermarks(release)


def incremental_source_extract(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage only the source rows that changed since each dimension's watermark."""
    tables, warehouse = open_warehouse(
        spark, data_dir, warehouse_dir, *_SOURCE_DIMENSION_TABLES
    )
    with warehouse.release() as release:
        return marks.extract_changes(release, tables)


def terminal_versions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of terminal locations from the terminal snapshots."""
    tables, warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    with warehouse.release() as release:
        return snapshots.update_terminal_versions(release, tables.read("terminal_rows"))


def merge_blacklist(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the daily blacklists into a cumulative table with one row per passport."""
    tables, warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    with warehouse.release() as release:
        return snapshots.merge_blacklist_deliveries(
            release, tables.read("blacklist_rows")
        )


def blacklist_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods each passport was blacklisted, with a new version whenever its entry date changed."""
    daily_df = snapshots.daily_blacklist_entries(
        ParquetTables(spark, data_dir).read("blacklist_rows")
    )
    return snapshots.build_version_history(daily_df, "passport_num", ["entry_dt"])
