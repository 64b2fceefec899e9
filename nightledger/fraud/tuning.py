"""Backtests of the sequence rules under different time limits and batch boundaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nightledger.fraud import cities, probing
from nightledger.fraud.report import HIT_COLUMNS, sequence_hits

LIMITS_IN_MINUTES = (5, 10, 20, 30, 60, 120)


def _count_alerts_per_limit(
    candidates: DataFrame, event_type: str, predicate_prefix: str, limits: Sequence[int]
) -> DataFrame:
    """Count hits and cards per time limit, including limits with no hits.

    Each limit is converted to seconds and appended to `predicate_prefix` to form a SQL predicate.
    """
    per_card = candidates.groupBy("card_num").agg(
        *(
            expr(f"count_if({predicate_prefix} {limit * 60}) as hits_{limit}")
            for limit in limits
        )
    )
    totals = (
        f"struct({limit} as limit_minutes, coalesce(sum(hits_{limit}), 0) as hits, count_if(hits_{limit} > 0) as cards)"
        for limit in limits
    )
    all_limits = per_card.agg(expr(f"array({', '.join(totals)}) as totals"))
    return all_limits.selectExpr(f"'{event_type}' as event_type", "inline(totals)")


def backtest_limits(
    transactions: DataFrame,
    terminals: DataFrame,
    limits: Sequence[int] = LIMITS_IN_MINUTES,
) -> DataFrame:
    """Count hits and cards for rules 3 and 4 at each time limit, in a single pass per rule."""
    hot_cards = probing.sample_hot_cards(transactions, terminals)
    location_events = cities.sightings(transactions, terminals, sample=hot_cards.sample)
    city_changes = cities.find_city_changes(
        location_events, hot_cards=hot_cards, gap=f"< {max(limits) * 60}"
    )
    matches = probing.find_probing_matches(
        transactions, seconds=max(limits) * 60, hot_cards=hot_cards
    )
    return _count_alerts_per_limit(
        city_changes, "3", "gap_seconds <", limits
    ).unionByName(_count_alerts_per_limit(matches, "4", "span_seconds <=", limits))


def find_nightly_discrepancies(
    transactions: DataFrame, terminals: DataFrame
) -> DataFrame:
    """Return hits found only over the full history (`missed`) or only by nightly runs (`spurious`)."""
    hot_cards = probing.sample_hot_cards(transactions, terminals)
    full_history_hits = sequence_hits(transactions, terminals, hot_cards)
    nightly_hits = sequence_hits(transactions, terminals, hot_cards, ["file_date"])
    return (
        full_history_hits.selectExpr(*HIT_COLUMNS, "true as overall")
        .unionByName(nightly_hits.selectExpr(*HIT_COLUMNS, "false as overall"))
        .groupBy(*HIT_COLUMNS)
        .agg(
            expr(
                "case when every(overall) then 'missed' when not any(overall) then 'spurious' end as status"
            )
        )
        .where("status is not null")
    )
