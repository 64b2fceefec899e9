"""Fraud queries over a directory of Parquet tables.

Queries that persist their result publish it to `warehouse_dir`, or to a temporary warehouse if none is given.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nightledger.fraud import (
    cities,
    documents,
    evidence,
    merchants,
    near_misses,
    probing,
    report,
    tuning,
)
from nightledger.fraud.holders import PERSON_COLUMNS, Holders
from nightledger.fraud.report import Screening, format_report, write_report, write_rule
from nightledger.operators.sequences import SliceBoundaries
from nightledger.plans.opening import DEFAULT_RUN_TIME
from nightledger.sources.tables import ParquetTables
from nightledger.sources.transaction_text import data_lines, filter_well_formed
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Warehouse


def _load_screening(spark: SparkSession, data_dir: str) -> Screening:
    return Screening.of(ParquetTables(spark, data_dir), "blacklist_rows")


def _load_document_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Holders, DataFrame]:
    tables = ParquetTables(spark, data_dir)
    return (
        tables.read("fact_transactions"),
        Holders.of(tables),
        tables.read("blacklist_rows"),
    )


def _load_location_events(tables: ParquetTables) -> tuple[DataFrame, SliceBoundaries]:
    transactions = tables.read("fact_transactions")
    terminals = tables.read("dim_terminals")
    hot_cards = probing.sample_hot_cards(transactions, terminals)
    return cities.sightings(transactions, terminals, sample=hot_cards.sample), hot_cards


def _publish_rule(
    alerts: DataFrame, event_type: str, warehouse_dir: str | None, run_time: datetime
) -> DataFrame:
    with Warehouse(alerts.sparkSession, warehouse_dir).release() as release:
        return write_rule(
            release, format_report(alerts, run_time.date()), event_type, run_time.date()
        )


def fraud_invalid_passport(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Report clients who transacted with an expired or blacklisted passport (rule 1)."""
    transactions, holders, blacklist = _load_document_inputs(spark, data_dir)
    alerts = documents.build_invalid_passport_alerts(
        documents.card_days(transactions), holders, blacklist
    )
    return _publish_rule(alerts, "1", warehouse_dir, run_time)


def fraud_expired_account(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Report clients who transacted on an expired account (rule 2)."""
    tables = ParquetTables(spark, data_dir)
    card_days = documents.card_days(tables.read("fact_transactions"))
    return _publish_rule(
        documents.build_expired_account_alerts(card_days, Holders.of(tables)),
        "2",
        warehouse_dir,
        run_time,
    )


def fraud_two_cities(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Report the holders of cards that were used in two cities within an hour (rule 3)."""
    tables = ParquetTables(spark, data_dir)
    transactions = tables.read("fact_transactions")
    terminals = tables.read("dim_terminals")
    hits = report.find_city_change_hits(
        transactions, terminals, probing.sample_hot_cards(transactions, terminals)
    )
    alerts = report.build_card_alerts(
        report.get_first_hit_per_card(hits), Holders.of(tables)
    )
    return _publish_rule(alerts, "3", warehouse_dir, run_time)


def fraud_amount_probing(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Report the holders of cards with a successful transaction, then three rejects of decreasing amounts (rule 4)."""
    tables = ParquetTables(spark, data_dir)
    transactions = tables.read("fact_transactions")
    hits = report.find_probing_hits(
        transactions, probing.sample_hot_cards(transactions)
    )
    return _publish_rule(
        report.build_card_alerts(hits, Holders.of(tables)), "4", warehouse_dir, run_time
    )


def fraud_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Apply all four rules and publish their findings as the report for the run date."""
    findings = _load_screening(spark, data_dir).report(run_time.date())
    with Warehouse(spark, warehouse_dir).release() as release:
        return write_report(release, findings, [run_time.date()])


def fraud_report_backfill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the report for each `file_date`, using only that daily batch's transactions."""
    screening = _load_screening(spark, data_dir)
    report_dates = (
        screening.transactions.selectExpr("file_date + 1 as report_dt")
        .distinct()
        .collect()
    )
    with Warehouse(spark, warehouse_dir).release() as release:
        return write_report(
            release,
            screening.nightly_reports(),
            [row.report_dt for row in report_dates],
        )


def fraud_evidence(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish every transaction that supports a finding, with its rule and client."""
    with Warehouse(spark, warehouse_dir).release() as release:
        return release.replace(
            "fraud_evidence", evidence.build_evidence(_load_screening(spark, data_dir))
        )


def client_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clients by how many rules they trigger, and how often."""
    return evidence.rank_clients(
        evidence.build_evidence(_load_screening(spark, data_dir))
    )


def fraud_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged transactions, cards, clients and first-time offenders per rule and day."""
    return evidence.summarize_by_day(
        evidence.build_evidence(_load_screening(spark, data_dir))
    )


def fraud_passport_as_of_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply rule 1 with a point-in-time blacklist: an entry does not flag transactions that predate it."""
    return documents.build_passport_alerts_since_listing(
        *_load_document_inputs(spark, data_dir)
    )


def repeat_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the nightly findings of rules 1 and 2 into one case per person and rule."""
    return documents.build_recurring_cases(*_load_document_inputs(spark, data_dir))


def invalid_document_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amount each client transacted with invalid documents."""
    return documents.compute_exposure(*_load_document_inputs(spark, data_dir))


def blacklist_retro_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """List clients' transactions in the 30 days before they were blacklisted."""
    return documents.find_operations_before_listing(
        *_load_document_inputs(spark, data_dir)
    )


def blacklist_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients whose passport differs from a blacklist entry only in whitespace or punctuation."""
    tables = ParquetTables(spark, data_dir)
    return near_misses.find_blacklist_near_misses(
        tables.read("dim_clients"), tables.read("blacklist_rows")
    )


def expiry_watchlist(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """List the documents in use that will start to trigger rule 1 or 2 within 30 days."""
    tables = ParquetTables(spark, data_dir)
    return documents.find_expiring_documents(
        tables.read("fact_transactions"), Holders.of(tables), run_time.date()
    )


def fraud_two_cities_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply rule 3 using actual elapsed time, returning both cities and the cardholder."""
    tables = ParquetTables(spark, data_dir)
    first_city_changes = cities.find_first_city_changes_within_hour(
        *_load_location_events(tables)
    )
    columns = (
        "card_num",
        "trans_date as event_ts",
        "from_city",
        "to_city",
        "gap_seconds",
        *PERSON_COLUMNS,
    )
    return Holders.of(tables).attach(first_city_changes).selectExpr(*columns)


def fraud_two_cities_as_of_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply rule 3 to the pending batches, using point-in-time terminal locations."""
    tables = ParquetTables(spark, data_dir)
    parsed = documents.successes(
        filter_well_formed(data_lines(tables.read("transaction_lines")))
    )
    transactions = materialize(
        parsed.drop("file_name", "file_date", "oper_type", "amt"), "successes"
    )
    location_events = cities.locate_transactions_as_of(
        transactions, tables.read("terminal_rows")
    )
    return cities.find_city_changes(
        location_events, hot_cards=probing.sample_hot_cards(transactions)
    )


def city_pair_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule 3 hits per city pair."""
    location_events, hot_cards = _load_location_events(ParquetTables(spark, data_dir))
    return cities.count_changes_by_city_pair(
        cities.find_city_changes(location_events, hot_cards=hot_cards)
    )


def fraud_probing_then_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful probing: three rejects of decreasing amounts, then a smaller successful transaction."""
    tables = ParquetTables(spark, data_dir)
    matches = probing.find_probing_matches(
        tables.read("fact_transactions"), probing.REJECTS_THEN_SUCCESS
    )
    columns = (
        "card_num",
        "trans_id",
        "trans_date as event_ts",
        "first_amt",
        "amt",
        *PERSON_COLUMNS,
    )
    return Holders.of(tables).attach(matches).selectExpr(*columns)


def probing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of rejects with decreasing amounts, of any length, and the transactions before and after each."""
    return probing.find_decreasing_reject_runs(
        ParquetTables(spark, data_dir).read("fact_transactions")
    )


def probing_terminal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the terminals at which probing sequences end."""
    return probing.rank_probed_terminals(
        ParquetTables(spark, data_dir).read("fact_transactions")
    )


def rule_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that rules 3 and 4 would raise at other time limits."""
    tables = ParquetTables(spark, data_dir)
    return tuning.backtest_limits(
        tables.read("fact_transactions"), tables.read("dim_terminals")
    )


def findings_missed_by_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequence-rule false negatives and false positives caused by processing each daily batch separately."""
    tables = ParquetTables(spark, data_dir)
    return tuning.find_nightly_discrepancies(
        tables.read("fact_transactions"), tables.read("dim_terminals")
    )


def common_points_of_compromise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terminals that unusually many cards had used before they were probed."""
    return merchants.find_common_points_of_compromise(
        ParquetTables(spark, data_dir).read("fact_transactions")
    )


def refunds_without_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each terminal's refunds in excess of the same cards' purchases at that terminal."""
    return merchants.find_excess_refunds(
        ParquetTables(spark, data_dir).read("fact_transactions")
    )
