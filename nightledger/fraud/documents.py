"""Rules 1 and 2: successful transactions with an expired or blacklisted passport, or on an expired account.

A document expires at 00:00:00 on its expiry date, so a transaction one second later is a hit. Since validity only
changes at midnight, transactions are pre-aggregated by card and day before the join to cardholders. This reduces
even a hot card to one row per day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, datediff, desc_nulls_last, expr, lit

from nightledger.fraud.holders import PERSON_COLUMNS, Holders
from nightledger.fraud.watchlist import PASSPORT_EXPIRY, Watchlist
from nightledger.functions.aggregates import sum_amount
from nightledger.functions.clock import to_calendar_date
from nightledger.operators.frames import label_rows
from nightledger.operators.skew import lookup_join
from nightledger.storage.scratch import materialize


def successes(transactions: DataFrame) -> DataFrame:
    """Return successful transactions with a non-null card number."""
    return transactions.where("oper_result = 'SUCCESS' and card_num is not null")


def build_rule_conditions(timestamp_col: str) -> dict[str, str]:
    """Return SQL predicates for rules 1 and 2, for successful transactions joined to their cardholders."""
    return {
        "1": f"listed or {PASSPORT_EXPIRY} < {timestamp_col}",
        "2": f"valid_to < {timestamp_col}",
    }


def client_terms(
    holders: Holders, blacklist: DataFrame, card_col: str = "card_num"
) -> DataFrame:
    """Return the earliest passport and account expiry dates and a blacklist flag per `card_col` and client."""
    return (
        holders.screened(blacklist)
        .distinct()
        .links()
        .groupBy(card_col, "client_id")
        .agg(
            expr(f"min({PASSPORT_EXPIRY}) as passport_valid_to"),
            expr("min(valid_to) as valid_to"),
            expr("bool_or(listed) as listed"),
        )
    )


def card_days(transactions: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate successful transactions by card and day. Midnight and null timestamps form separate groups."""
    day = to_calendar_date("trans_date")
    return (
        successes(transactions)
        .groupBy(
            *scope,
            "card_num",
            day.alias("day"),
            (day == col("trans_date")).alias("at_midnight"),
        )
        .agg(
            expr("min(trans_date) as first_ts"),
            expr("max(trans_date) as last_ts"),
            expr("count(*) as transactions"),
            expr("sum(amt) as amt_sum"),
        )
    )


def merge_alerts(alerts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Merge alerts into one row per rule and person, keeping the earliest and latest timestamps."""
    per_person = alerts.groupBy(*scope, "event_type", *PERSON_COLUMNS)
    return per_person.agg(
        expr("min(first_ts) as first_ts"), expr("max(last_ts) as last_ts")
    )


def document_alerts(client_days: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Evaluate rules 1 and 2 in a single pass over `Watchlist.client_days`.

    Returns `event_type`, the person columns, `first_ts` and `last_ts`.
    """
    return merge_alerts(
        label_rows(client_days, "event_type", build_rule_conditions("first_ts")), scope
    )


def build_invalid_passport_alerts(
    daily_totals: DataFrame, holders: Holders, blacklist: DataFrame
) -> DataFrame:
    """Build alerts for expired or blacklisted passports (rule 1)."""
    return _build_single_rule_alerts(
        "1", daily_totals, Watchlist.of(holders, blacklist)
    )


def build_expired_account_alerts(
    daily_totals: DataFrame, holders: Holders
) -> DataFrame:
    """Build alerts for expired accounts (rule 2). No blacklist is needed."""
    return _build_single_rule_alerts("2", daily_totals, Watchlist.of(holders, None))


def _build_single_rule_alerts(
    event_type: str, daily_totals: DataFrame, watchlist: Watchlist
) -> DataFrame:
    hits = watchlist.client_days(daily_totals).where(
        build_rule_conditions("first_ts")[event_type]
    )
    return merge_alerts(hits.withColumn("event_type", lit(event_type)))


def build_passport_alerts_since_listing(
    transactions: DataFrame, holders: Holders, blacklist: DataFrame
) -> DataFrame:
    """Evaluate rule 1 with blacklisting effective from `entry_dt`, reporting expiry and blacklist hits separately."""
    is_expired = f"{PASSPORT_EXPIRY} < first_ts"
    is_blacklisted = "entry_dt <= first_ts"
    return (
        Watchlist.of(holders, blacklist)
        .client_days(card_days(transactions))
        .where(f"{is_expired} or {is_blacklisted}")
        .groupBy(*PERSON_COLUMNS)
        .agg(
            expr("min(day) as event_dt"),
            expr(f"min(first_ts) filter (where {is_expired}) as first_expired_ts"),
            expr(f"min(first_ts) filter (where {is_blacklisted}) as first_listed_ts"),
        )
    )


def build_recurring_cases(
    transactions: DataFrame, holders: Holders, blacklist: DataFrame
) -> DataFrame:
    """Build one case per rule and person, summarizing the file dates on which a nightly run would flag them."""
    client_days = Watchlist.of(holders, blacklist).client_days(
        card_days(transactions, ["file_date"]), ["file_date"]
    )
    nightly_alerts = document_alerts(client_days, ["file_date"])
    case_keys = ("event_type", *PERSON_COLUMNS)
    # Gaps and islands: a case has one row per file date, so date minus row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy(*case_keys).orderBy("file_date")
    )
    return (
        nightly_alerts.withColumn("streak", date_sub("file_date", row_number))
        .groupBy(*case_keys, "streak")
        .agg(
            expr("min(file_date) as first_day"),
            expr("max(file_date) as last_day"),
            expr("count(*) as days"),
        )
        .groupBy(*case_keys)
        .agg(
            expr("min(first_day) as first_day"),
            expr("max(last_day) as last_day"),
            expr("sum(days) as days_found"),
            expr("max(days) as longest_streak"),
        )
    )


def compute_exposure(
    transactions: DataFrame, holders: Holders, blacklist: DataFrame
) -> DataFrame:
    """Compute the amount each client transacted with invalid documents. A transaction counts once per reason."""
    reason_conditions = {
        "passport_expired": "passport_valid_to < first_ts",
        "blacklisted": "listed",
        "account_expired": "valid_to < first_ts",
    }
    aggs = (
        expr("sum(transactions) as transactions"),
        expr("sum(cards) as cards"),
        sum_amount("amt_sum").alias("amt_sum"),
        expr("min(first_ts) as first_ts"),
        expr("max(last_ts) as last_ts"),
    )
    card_bundles, bundled_holders = holders.bundled()
    # A document never becomes valid again, so any card with a hit has one on its last day. Count it on that row only.
    is_last = (
        F.row_number().over(
            Window.partitionBy("card_num").orderBy(desc_nulls_last("first_ts"))
        )
        == 1
    )
    daily_totals = (
        card_days(transactions)
        .withColumn("cards", is_last.cast("int"))
        .join(card_bundles, "card_num")
    )
    daily_totals = daily_totals.groupBy("bundle", "day", "at_midnight").agg(*aggs)
    validity = materialize(
        client_terms(bundled_holders, blacklist, "bundle"), "client-terms"
    )
    return (
        label_rows(
            lookup_join(validity, daily_totals, "bundle"), "reason", reason_conditions
        )
        .groupBy("client_id", "reason")
        .agg(*aggs)
    )


def find_operations_before_listing(
    transactions: DataFrame,
    holders: Holders,
    blacklist: DataFrame,
    lookback_days: int = 30,
) -> DataFrame:
    """Return distinct successful transactions in the `lookback_days` before a client's passport was blacklisted."""
    screened = holders.screened(blacklist).distinct()
    blacklisted_links = screened.links_of(
        screened.clients.where("entry_dt is not null")
    )
    cards = materialize(
        blacklisted_links.select(
            "card_num", "passport", "client_id", "entry_dt"
        ).distinct(),
        "listed-cards",
    )
    successful_transactions = successes(transactions).select(
        "card_num", "trans_id", "trans_date", "amt"
    )
    return (
        lookup_join(successful_transactions, cards, "card_num")
        .withColumn("days_before", datediff("entry_dt", to_calendar_date("trans_date")))
        .where(f"days_before between 1 and {lookback_days}")
        .select(
            "passport",
            "client_id",
            *successful_transactions.columns,
            "entry_dt",
            "days_before",
        )
        .distinct()
    )


def find_expiring_documents(
    transactions: DataFrame, holders: Holders, run_date: date, horizon_days: int = 30
) -> DataFrame:
    """Return passports and accounts that have active cards and expire within `horizon_days` of the run date."""
    run_date_sql = f"date'{run_date}'"
    last_success = expr(
        f"max(trans_date) filter (where trans_date < {run_date_sql}) as last_success_ts"
    )
    aggs = (
        expr("sum(active_cards) as active_cards"),
        expr("max(last_success_ts) as last_success_ts"),
    )
    card_bundles, bundled_holders = holders.bundled()
    active_cards = (
        successes(transactions)
        .groupBy("card_num")
        .agg(expr("1 as active_cards"), last_success)
    )
    active_bundles = (
        active_cards.join(card_bundles, "card_num").groupBy("bundle").agg(*aggs)
    )
    unpivot_expr = """
        stack(2, 'passport', passport, passport_valid_to, 'account', account_num, valid_to)
        as (document_type, document_num, expires_on)"""
    expiring_documents = (
        bundled_holders.distinct()
        .links()
        .selectExpr("bundle", "client_id", unpivot_expr)
        .withColumn("days_left", expr(f"datediff(expires_on, {run_date_sql})"))
        .where(f"days_left between 0 and {horizon_days}")
    )
    return (
        lookup_join(
            materialize(expiring_documents.distinct(), "due"), active_bundles, "bundle"
        )
        .groupBy(
            "client_id", "document_type", "document_num", "expires_on", "days_left"
        )
        .agg(*aggs)
    )
