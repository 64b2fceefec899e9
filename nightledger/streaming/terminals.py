"""Streaming jobs for current terminal state and windowed alerts on rejected transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, timestamp_seconds, window

from nightledger.functions.aggregates import sum_amount
from nightledger.functions.clock import (
    to_calendar_date,
    to_epoch_seconds,
    from_epoch_seconds,
)
from nightledger.operators.frames import max_per_key
from nightledger.schemas import TERMINALS
from nightledger.storage.warehouse import Release, Warehouse
from nightledger.streaming.job import StreamJob
from nightledger.streaming.lateness import GRACE_DAYS, LATENESS

CURRENT_TERMINALS_TABLE = "current_terminals"
CURRENT_TERMINALS_SCHEMA = (
    "terminal_id string, terminal_type string, terminal_city string, terminal_address string, "
    "first_seen date, last_seen date"
)
REJECT_WINDOWS_TABLE = "reject_windows"
REJECT_WINDOWS_SCHEMA = "terminal string, window_start timestamp_ntz, transactions bigint, rejects bigint, rejected_amt decimal(28,2)"

MIN_REJECTS = 3


def current_terminals(terminals_df: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain the latest record per terminal. Source file metadata is stored so older files cannot overwrite it."""
    order_cols = ("last_seen", "file_name", "row_no", *TERMINALS.attributes)

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        candidates_df = release.read_with(CURRENT_TERMINALS_TABLE, batch_df)
        first_seen = expr("min(first_seen) as first_seen")
        release.replace(
            CURRENT_TERMINALS_TABLE,
            max_per_key(candidates_df, ["terminal_id"], order_cols, first_seen),
        )

    valid_df = terminals_df.where("terminal_id is not null")
    updates_df = valid_df.selectExpr(
        "* except (file_date)", "file_date as first_seen", "file_date as last_seen"
    )
    return StreamJob(CURRENT_TERMINALS_TABLE, updates_df, warehouse, process_batch)


def reject_windows(
    transactions_df: DataFrame, warehouse: Warehouse, min_rejects: int = MIN_REJECTS
) -> StreamJob:
    """Alert on terminals with at least `min_rejects` rejects in a one-hour window sliding every 20 minutes.

    Spark keeps the running totals and evicts a window's state after the grace period. Totals only increase, so
    an alert is never retracted, and the version with the most transactions is the latest.
    """
    metric_cols = ("transactions", "rejects", "rejected_amt")

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        keys = ["business_date", "terminal", "window_start"]
        release.upsert(
            REJECT_WINDOWS_TABLE,
            batch_df,
            "business_date",
            lambda df: max_per_key(df, keys, metric_cols),
        )

    # Watermarks require instants. Interpreting local time as UTC keeps windows independent of the session time zone.
    event_time = timestamp_seconds(to_epoch_seconds("trans_date"))
    alerts_df = (
        transactions_df.where(f"terminal is not null and {LATENESS} is null")
        .withColumn("instant", event_time)
        .withWatermark("instant", f"{GRACE_DAYS + 1} days")
        .groupBy("terminal", window("instant", "1 hour", "20 minutes"))
        .agg(
            expr("count(*) as transactions"),
            expr("count_if(oper_result = 'REJECT') as rejects"),
            sum_amount("if(oper_result = 'REJECT', amt, null)").alias("rejected_amt"),
        )
        .where(f"rejects >= {min_rejects}")
        .select(
            "terminal",
            from_epoch_seconds("unix_seconds(window.start)").alias("window_start"),
            *metric_cols,
        )
        .withColumn("business_date", to_calendar_date("window_start"))
    )
    return StreamJob(REJECT_WINDOWS_TABLE, alerts_df, warehouse, process_batch)
