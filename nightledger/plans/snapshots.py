"""History tables built from the daily full snapshots of terminals and of the blacklist."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lag, lead, struct

from nightledger.operators.frames import max_per_key
from nightledger.schemas import TERMINALS
from nightledger.storage.warehouse import Release


def daily_terminals(terminals_df: DataFrame) -> DataFrame:
    """Return the last row per terminal and day. Null ids are kept so that the snapshot date is still recorded."""
    return max_per_key(
        terminals_df,
        ["terminal_id", "file_date"],
        ["file_name", "row_no", *TERMINALS.attributes],
    )


def build_version_history(
    daily_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history, collapsing a key's consecutive snapshots with equal attributes into one version.

    `daily_df` must have one row per key and `file_date`.
    """
    # Each window partition and the broadcast hold at most one row per snapshot date, so they stay small.
    next_snapshot_date = lead("file_date").over(Window.orderBy("file_date"))
    snapshot_dates_df = (
        daily_df.select("file_date")
        .distinct()
        .withColumn("valid_to", next_snapshot_date)
    )
    key_window = Window.partitionBy(key).orderBy("file_date")
    values = struct(*attributes)
    is_same_version = (lag("valid_to").over(key_window) == col("file_date")) & (
        lag(values).over(key_window) == values
    )
    in_next_snapshot = lead("file_date").over(key_window) == col("valid_to")
    closed_by_expr = "case when listed_next then 'changed' when valid_to is not null then 'removed' end"
    return (
        daily_df.where(f"{key} is not null")
        .join(broadcast(snapshot_dates_df), "file_date")
        .withColumns({"continues": is_same_version, "listed_next": in_next_snapshot})
        .withColumn(
            "version_no",
            expr("count_if(continues is not true)").over(key_window).cast("int"),
        )
        .groupBy(key, "version_no", *attributes)
        .agg(
            expr("min(file_date) as valid_from"),
            expr("max_by(valid_to, file_date) as valid_to"),
            expr(f"max_by({closed_by_expr}, file_date) as closed_by"),
        )
    )


def update_terminal_versions(release: Release, terminals_df: DataFrame) -> DataFrame:
    """Ingest full snapshots and rebuild the version table. Handles late-arriving and redelivered snapshots."""
    release.replace_partitions(
        "terminal_snapshots", daily_terminals(terminals_df), "file_date"
    )
    versions_df = build_version_history(
        release.read("terminal_snapshots"), TERMINALS.key, TERMINALS.attributes
    )
    return release.replace("terminal_versions", versions_df)


def daily_blacklist_entries(blacklist_df: DataFrame) -> DataFrame:
    """Return the earliest `entry_dt` per passport and day. Null passports are kept to record the snapshot date."""
    return blacklist_df.groupBy("passport_num", "file_date").agg(
        expr("min(entry_dt) as entry_dt")
    )


def merge_blacklist_deliveries(release: Release, blacklist_df: DataFrame) -> DataFrame:
    """Upsert deliveries into a table with one row per passport. The merge is idempotent and order-independent.

    The dates on which each passport was listed are stored in a separate table, because a count alone can't
    distinguish a redelivery from a new delivery.
    """
    entries_df = release.read_with(
        "blacklist_days", blacklist_df.select("passport_num", "file_date", "entry_dt")
    )
    daily_df = release.replace("blacklist_days", daily_blacklist_entries(entries_df))
    passports_df = (
        daily_df.where("passport_num is not null")
        .groupBy("passport_num")
        .agg(
            expr("min(entry_dt) as entry_dt"),
            expr("min(file_date) as first_file_date"),
            expr("max(file_date) as last_file_date"),
            expr("count(*) as days_listed"),
        )
        .withColumn(
            "still_listed",
            col("last_file_date") == daily_df.agg(F.max("file_date")).scalar(),
        )
    )
    return release.replace("blacklisted_passports", passports_df)
