"""Data quality checks on warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr, lit

from nightledger.fraud.holders import Holders
from nightledger.functions.aggregates import sum_amount
from nightledger.functions.clock import to_calendar_date
from nightledger.operators.skew import lookup_join
from nightledger.schemas import TRANSACTION_COLUMNS
from nightledger.storage.scratch import materialize


def find_duplicate_or_null_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Return a table's duplicate and null keys, with their total and distinct row counts."""
    return (
        df.groupBy(*df.columns)
        .agg(expr("count(*) as copies"))
        .groupBy(lit(table).alias("table_name"), col(key).alias("key_value"))
        .agg(expr("sum(copies) as row_count"), expr("count(*) as distinct_rows"))
        .where("row_count > 1 or key_value is null")
    )


def _card_link_statuses(holders: Holders) -> DataFrame:
    """Return each card's account and client link status. Matches are counted at each level to avoid join fan-out."""
    clients_df = holders.clients.groupBy("client_id").agg(
        expr("least(count(*), 2) as links")
    )
    accounts_df = lookup_join(
        holders.accounts, clients_df, "client_id", "left"
    ).groupBy("account_num")
    accounts_df = accounts_df.agg(expr("least(coalesce(sum(links), 0), 2) as links"))
    status_expr = """
        case when sum(links) is null then 'no_account' when sum(links) = 0 then 'no_client'
             when sum(links) = 1 then 'linked' else 'multiplied' end as link_status"""
    return (
        lookup_join(holders.cards, accounts_df, "account_num", "left")
        .groupBy("card_num")
        .agg(expr(status_expr))
    )


def audit_links(
    transactions_df: DataFrame, holders: Holders, terminals_df: DataFrame
) -> DataFrame:
    """Count each delivery's transactions by holder match (none, one or several) and whether their terminal is known."""
    card_status_df = materialize(_card_link_statuses(holders), "card-statuses")
    known_terminals_df = terminals_df.selectExpr(
        "terminal_id as terminal", "true as terminal_known"
    ).distinct()
    projected_df = transactions_df.select("file_date", "card_num", "terminal", "amt")
    status_expr = "coalesce(link_status, if(card_num is null, 'null_card', 'no_card')) as link_status"
    # Aggregate between the joins so that the second one processes only a few rows per terminal and day.
    terminal_totals_df = (
        lookup_join(projected_df, card_status_df, "card_num", "left")
        .groupBy("file_date", expr(status_expr), "terminal")
        .agg(expr("count(*) as transactions"), expr("sum(amt) as amt_sum"))
    )
    return (
        terminal_totals_df.join(known_terminals_df, "terminal", "left")
        .groupBy(
            "file_date", "link_status", expr("terminal_known is true as terminal_known")
        )
        .agg(
            expr("sum(transactions) as transactions"),
            sum_amount("amt_sum").alias("amt_sum"),
        )
    )


def audit_lateness(transactions_df: DataFrame) -> DataFrame:
    """Count transactions per delivery and days of delay, and how many already appeared in an earlier delivery."""
    delay_days = datediff("file_date", to_calendar_date("trans_date")).alias(
        "delay_days"
    )
    # Pre-aggregate to one row per id, delivery and delay, regardless of the number of duplicates.
    id_totals_df = transactions_df.groupBy("trans_id", "file_date", delay_days).agg(
        expr("count(*) as transactions"), expr("sum(amt) as amt_sum")
    )
    is_resent = "trans_id is not null and file_date > min(file_date) over (partition by trans_id)"
    return (
        id_totals_df.selectExpr("*", f"if({is_resent}, transactions, 0) as resent")
        .groupBy("file_date", "delay_days")
        .agg(
            expr("sum(transactions) as transactions"),
            sum_amount("amt_sum").alias("amt_sum"),
            expr("sum(resent) as resent"),
        )
    )


def find_corrections(transactions_df: DataFrame) -> DataFrame:
    """Return the transactions whose latest version differs from their first, with the columns that changed.

    Duplicate ids within a delivery resolve to the row with the greatest values, as in the fact table merge.
    """
    value_columns = TRANSACTION_COLUMNS[1:]
    diff_exprs = ", ".join(
        f"if(first.{name} is distinct from last.{name}, '{name}', null)"
        for name in value_columns
    )
    return (
        transactions_df.where("trans_id is not null")
        .groupBy("trans_id")
        .agg(
            expr(
                f"max(struct(-unix_date(file_date), {', '.join(value_columns)}, file_date)) as first"
            ),
            expr(f"max(struct(file_date, {', '.join(value_columns)})) as last"),
        )
        .selectExpr(
            "trans_id",
            "first.file_date as first_file_date",
            "last.file_date as last_file_date",
            f"concat_ws(',', {diff_exprs}) as changed_columns",
            "first.amt as first_amt",
            "last.amt as last_amt",
        )
        .where("changed_columns != ''")
    )
