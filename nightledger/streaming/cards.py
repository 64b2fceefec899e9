"""Streaming alerts for rules 3 and 4 and for card bursts.

An alert is published with `status` open as soon as its rows arrive. Late data may still update or retract it.
Once the delivery date passes the grace period, the alert becomes final and is never rewritten.

Per-card state lives in a table rather than in Spark's state store, which would hold all recent rows of a hot
card as a single value in one task. This also allows the batch rules to be reused unchanged.
"""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor

from nightledger.fraud import cities, probing
from nightledger.functions.clock import to_epoch_seconds
from nightledger.operators.frames import last_per_key
from nightledger.session import run_concurrently
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Release, Warehouse
from nightledger.streaming.job import StreamJob
from nightledger.streaming.lateness import GRACE_DAYS, LATENESS

TWO_CITIES_TABLE = "two_city_alerts"
TWO_CITIES_SCHEMA = "card_num string, trans_id string, trans_date timestamp_ntz, from_city string, to_city string, gap_seconds bigint"
PROBING_TABLE = "probing_alerts"
PROBING_SCHEMA = (
    "card_num string, trans_id string, trans_date timestamp_ntz, amt decimal(18,2), "
    "first_ts timestamp_ntz, first_amt decimal(18,2)"
)
BURSTS_TABLE = "card_bursts"
BURSTS_SCHEMA = (
    "card_num string, first_ts timestamp_ntz, last_ts timestamp_ntz, operations bigint, rejects bigint, "
    "max_amt decimal(18,2)"
)

BURST_GAP_SECONDS = probing.PROBING_WINDOW_SECONDS
MIN_BURST_OPERATIONS = len(probing.SUCCESS_THEN_REJECTS)

# Takes the union of state and new rows, plus the previous and current watermarks (the first open day) as SQL date
# literals. Returns the alerts not already finalized, with a `final` flag, and the rows to retain as state.
Rule = Callable[[DataFrame, str, str], tuple[DataFrame, DataFrame]]


def _build_card_alert_job(
    table: str,
    transactions: DataFrame,
    warehouse: Warehouse,
    transform: Callable[[DataFrame], DataFrame],
    rule: Rule,
) -> StreamJob:
    """Build a job writing alerts to `table`, late or invalid rows to `<table>_set_aside`, state to `<table>_recent`."""
    watermark_key = f"{table}.first_open_day"
    state_table = f"{table}_recent"

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        prev_watermark = date.fromisoformat(
            release.notes.get(watermark_key, str(date.min))
        )
        max_file_date = batch_df.agg(F.max("file_date")).first()[0]
        watermark = (
            max(prev_watermark, max_file_date - timedelta(GRACE_DAYS))
            if max_file_date
            else prev_watermark
        )
        closed_sql = f"if(trans_date < date'{prev_watermark}', 'day_closed', null)"
        flagged_df = batch_df.selectExpr(
            "*",
            f"if(card_num is null, 'no_card', nvl({LATENESS}, {closed_sql})) as reason",
        )
        input_df = release.read_with(
            state_table, transform(flagged_df.where("reason is null"))
        )
        alerts, state_df = rule(
            input_df, f"date'{prev_watermark}'", f"date'{watermark}'"
        )
        alerts = alerts.selectExpr(
            "* except (final)", "if(final, 'final', 'open') as status"
        )
        run_concurrently(
            release.spark,
            lambda: release.append(table, alerts, "status", instead_of=["open"]),
            lambda: release.replace(state_table, state_df),
            lambda: release.append(
                f"{table}_set_aside", flagged_df.where("reason is not null")
            ),
        )
        release.notes[watermark_key] = str(watermark)

    return StreamJob(table, transactions, warehouse, process_batch)


def _filter_unfinalized_hits(
    hits: DataFrame, prev_watermark: str, watermark: str
) -> DataFrame:
    return hits.where(f"trans_date >= {prev_watermark}").selectExpr(
        "*", f"trans_date < {watermark} as final"
    )


def two_city_alerts(
    transactions: DataFrame, terminals: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Build the rule 3 job. Gaps are unbounded, so state retains each card's last location before the watermark."""

    def build_location_events(operations: DataFrame) -> DataFrame:
        return materialize(cities.sightings(operations, terminals), "sightings")

    def apply_rule(
        events: DataFrame, prev_watermark: str, watermark: str
    ) -> tuple[DataFrame, DataFrame]:
        last_events = last_per_key(
            events.where(f"trans_date < {watermark}"),
            ["card_num"],
            cities.LOCATION_EVENT_ORDER,
        )
        state_df = last_events.unionByName(events.where(f"trans_date >= {watermark}"))
        return (
            _filter_unfinalized_hits(
                cities.find_city_changes(events), prev_watermark, watermark
            ),
            state_df,
        )

    return _build_card_alert_job(
        TWO_CITIES_TABLE, transactions, warehouse, build_location_events, apply_rule
    )


def probing_alerts(transactions: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build the rule 4 job. Rows over 20 minutes behind the watermark can't be in a new match and are evicted."""

    def apply_rule(
        operations: DataFrame, prev_watermark: str, watermark: str
    ) -> tuple[DataFrame, DataFrame]:
        matches = probing.find_probing_matches(operations).drop(
            "oper_result", "span_seconds"
        )
        state_df = operations.where(
            f"trans_date + interval {probing.PROBING_WINDOW_SECONDS} seconds >= {watermark}"
        )
        return _filter_unfinalized_hits(matches, prev_watermark, watermark), state_df

    columns = ("card_num", *probing.OPERATION_ORDER)
    return _build_card_alert_job(
        PROBING_TABLE,
        transactions,
        warehouse,
        lambda df: df.select(*columns),
        apply_rule,
    )


def _aggregate_partial_bursts(operations: DataFrame) -> DataFrame:
    """Pre-aggregate into 20-minute buckets, at most 72 per card per day. A bucket's rows always share a burst."""
    time_bucket = floor(to_epoch_seconds("trans_date") / BURST_GAP_SECONDS).alias(
        "slot"
    )
    return (
        operations.groupBy("card_num", time_bucket)
        .agg(
            expr("min(trans_date) as first_ts"),
            expr("max(trans_date) as last_ts"),
            expr("count(*) as operations"),
            expr("count_if(oper_result = 'REJECT') as rejects"),
            expr("max(amt) as max_amt"),
        )
        .drop("slot")
    )


def _merge_partial_bursts(partial_bursts: DataFrame) -> DataFrame:
    card_window = Window.partitionBy("card_num").orderBy("first_ts")
    session_end = F.max(expr(f"last_ts + interval {BURST_GAP_SECONDS} seconds"))
    is_new_burst = col("first_ts") > session_end.over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_bursts.withColumn("begins", is_new_burst)
        .withColumn("burst", count_if("begins").over(card_window))
        .groupBy("card_num", "burst")
        .agg(
            expr("min(first_ts) as first_ts"),
            expr("max(last_ts) as last_ts"),
            expr("sum(operations) as operations"),
            expr("sum(rejects) as rejects"),
            expr("max(max_amt) as max_amt"),
        )
        .drop("burst")
    )


def card_bursts(transactions: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Detect bursts of four or more operations at most 20 minutes apart. State holds only open bursts' aggregates."""

    def apply_rule(
        partial_bursts: DataFrame, prev_watermark: str, watermark: str
    ) -> tuple[DataFrame, DataFrame]:
        is_final = expr(f"last_ts + interval {BURST_GAP_SECONDS} seconds < {watermark}")
        has_min_size = f"operations >= {MIN_BURST_OPERATIONS}"
        bursts = (
            _merge_partial_bursts(partial_bursts)
            .withColumn("final", is_final)
            .where(f"{has_min_size} or not final")
        )
        bursts = materialize(bursts, "bursts")
        return bursts.where(has_min_size), bursts.where("not final").drop("final")

    return _build_card_alert_job(
        BURSTS_TABLE, transactions, warehouse, _aggregate_partial_bursts, apply_rule
    )
