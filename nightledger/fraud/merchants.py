"""Terminal-level fraud indicators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr

from nightledger.fraud.documents import successes
from nightledger.fraud.probing import find_probing_matches
from nightledger.functions.aggregates import sum_amount
from nightledger.operators.ranking import number_rows
from nightledger.operators.skew import HotKeys, lookup_join
from nightledger.storage.scratch import materialize

SIGNIFICANCE_LEVEL = 0.05


def _filter_successes_with_terminal(transactions: DataFrame) -> DataFrame:
    return successes(transactions).where("terminal is not null")


def find_common_points_of_compromise(
    transactions: DataFrame, significance: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Find possibly compromised terminals: those used by unusually many cards before they were first probed.

    `expected_cards` is the average number of such cards for a terminal with the same card count. `p_value` is the
    Chernoff bound on the probability of `probed_cards` or more by chance, which also holds for small counts. Returns
    terminals with `p_value <= significance`, ranked in `terminal_rank`. Testing many terminals produces false
    positives, so only those that remain significant after a Bonferroni correction are `flagged`.
    """
    matches = find_probing_matches(transactions)
    probed_cards = materialize(
        matches.groupBy("card_num").agg(expr("min(first_ts) as probed_at")),
        "probed-cards",
    )
    successful_transactions = _filter_successes_with_terminal(transactions).select(
        "card_num", "terminal", "trans_date"
    )
    terminal_stats = (
        lookup_join(
            successful_transactions,
            probed_cards,
            "card_num",
            "left",
            HotKeys(transactions, "card_num"),
        )
        .groupBy("terminal", "card_num")
        .agg(expr("any(trans_date < probed_at) as probed_later"))
        .groupBy("terminal")
        .agg(expr("count(*) as cards"), expr("count_if(probed_later) as probed_cards"))
    )
    terminal_stats = materialize(terminal_stats, "terminals")
    num_terminals, base_rate = terminal_stats.selectExpr(
        "count(*)", "coalesce(sum(probed_cards) / sum(cards), 0d)"
    ).first()
    suspicious_terminals = (
        terminal_stats.withColumn("expected_cards", col("cards") * base_rate)
        .where("probed_cards > expected_cards")
        .withColumn(
            "log_p",
            expr(
                "probed_cards * (1 + ln(expected_cards / probed_cards)) - expected_cards"
            ),
        )
        .withColumn("p_value", exp("log_p"))
        .where(col("p_value") <= significance)
        .withColumn("flagged", col("p_value") * num_terminals <= significance)
    )
    ranked = number_rows(suspicious_terminals, "terminal_rank", "log_p", "terminal")
    return ranked.withColumn("terminal_rank", col("terminal_rank") + 1).drop("log_p")


def find_excess_refunds(transactions: DataFrame) -> DataFrame:
    """Sum each terminal's refunds in excess of each card's purchases there, a common cash-out pattern."""
    return (
        _filter_successes_with_terminal(transactions)
        .where("oper_type in ('PURCHASE', 'REFUND')")
        .groupBy("terminal", "card_num")
        .agg(
            expr("count_if(oper_type = 'REFUND') as refunds"),
            expr("sum(if(oper_type = 'REFUND', abs(amt), -abs(amt))) as uncovered"),
        )
        .where("uncovered > 0")
        .groupBy("terminal")
        .agg(
            expr("count(*) as cards"),
            expr("sum(refunds) as refunds"),
            sum_amount("uncovered").alias("uncovered_amt"),
        )
    )
