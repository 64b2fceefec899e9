"""Per-card anomaly scoring, to detect operations that the rule-based checks miss.

A card's profile covers its amounts, times of day and cities. For each of the three, an operation's score is its
negative log-likelihood under the profile, so 0 is entirely expected and 5 is a probability of about 1 in 150.
Short histories are smoothed towards the global profile, which is also the fallback for unseen cards.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    ln,
    struct,
    when,
    zeroifnull,
)

from nightledger.analytics.activity import get_terminal_cities
from nightledger.operators.skew import HotKeys, lookup_join
from nightledger.session import run_concurrently
from nightledger.storage.warehouse import Release, Snapshot

# Pseudo-counts for smoothing: each feature is estimated as if the card had this many extra globally average operations.
PRIOR_OPERATIONS = {"amount": 2, "hour": 20, "city": 1}
HOURS_PER_PERIOD = 3
# Variance floor on the log scale, so that a few cents' difference isn't anomalous for a card with constant amounts.
MIN_AMOUNT_VARIANCE = 0.01

_PERIODS = [f"in_period_{period}" for period in range(24 // HOURS_PER_PERIOD)]
# Per-operation expressions that are summed to build the profiles.
_AGGREGATE_INPUTS = {
    "amounts": "int(size is not null)",
    "sizes": "size",
    "squares": "size * size",
    "placed": "int(terminal_city is not null)",
    "timed": "int(period is not null)",
} | {name: f"int(period <=> {period})" for period, name in enumerate(_PERIODS)}
# Each aggregation level has a table with these keys and one struct column of sums, named after the level.
_GROUPING_KEYS_BY_LEVEL = {
    "city": ["terminal_city"],
    "card": ["card_num"],
    "card_in_city": ["card_num", "terminal_city"],
}


def _prepare_observations(
    transactions_df: DataFrame, terminals_df: DataFrame
) -> DataFrame:
    enriched_df = lookup_join(
        transactions_df.where("card_num is not null"),
        get_terminal_cities(terminals_df),
        "terminal",
        "left",
    )
    # Round log amounts to multiples of 1/64 so that floating-point sums are exact in any order.
    log_amount = "rint(64 * ln(1 + abs(double(amt)))) / 64 as size"
    return enriched_df.selectExpr(
        "*", log_amount, f"int(hour(trans_date) / {HOURS_PER_PERIOD}) as period"
    )


def _sums() -> list[Column]:
    return [expr(f"coalesce(sum({name}), 0) as {name}") for name in _AGGREGATE_INPUTS]


def build_card_profiles(
    release: Release, history_df: DataFrame, terminals_df: DataFrame
) -> None:
    """Aggregate the history by card and city in one pass, roll it up by card and by city, and save each level."""

    def save_profiles(level: str, df: DataFrame) -> DataFrame:
        profiles_df = df.groupBy(*_GROUPING_KEYS_BY_LEVEL[level]).agg(
            struct(*_sums()).alias(level)
        )
        return release.replace(f"habits_by_{level}", profiles_df).select(
            *_GROUPING_KEYS_BY_LEVEL[level], f"{level}.*"
        )

    operations_df = _prepare_observations(history_df, terminals_df).withColumns(
        {name: expr(sql) for name, sql in _AGGREGATE_INPUTS.items()}
    )
    subtotals_df = save_profiles("card_in_city", operations_df)
    run_concurrently(
        release.spark,
        lambda: save_profiles("card", subtotals_df),
        lambda: save_profiles("city", subtotals_df),
    )


def _smoothed_mean(
    feature: str, total: Column | str, count_col: str, prior_mean: Column | float
) -> Column:
    prior_weight = PRIOR_OPERATIONS[feature]
    return (zeroifnull(total) + prior_weight * prior_mean) / (
        zeroifnull(count_col) + prior_weight
    )


def _score_amount_anomaly(everyone: Row) -> Column:
    """Score the amount, assuming that each card's log amounts are normally distributed."""
    amount_count = max(everyone.amounts, 1)
    mean = _smoothed_mean(
        "amount", "card.sizes", "card.amounts", everyone.sizes / amount_count
    )
    mean_square = _smoothed_mean(
        "amount", "card.squares", "card.amounts", everyone.squares / amount_count
    )
    variance = greatest(mean_square - mean**2, lit(MIN_AMOUNT_VARIANCE))
    return (col("size") - mean) ** 2 / (2 * variance)


def _score_hour_anomaly(everyone: Row) -> Column:
    global_shares = lit(
        [(everyone[name] + 1) / (everyone.timed + len(_PERIODS)) for name in _PERIODS]
    )
    card_counts = array(*(f"card.{name}" for name in _PERIODS))
    return -ln(
        _smoothed_mean(
            "hour",
            get(card_counts, "period"),
            "card.timed",
            get(global_shares, "period"),
        )
    )


def _score_city_anomaly(everyone: Row) -> Column:
    global_share = (zeroifnull("city.placed") + 1) / (everyone.placed + 1)
    share = _smoothed_mean("city", "card_in_city.placed", "card.placed", global_share)
    return when(isnotnull("terminal_city"), -ln(share))


def score(
    warehouse: Snapshot, transactions_df: DataFrame, terminals_df: DataFrame
) -> DataFrame:
    """Return the amount, hour and city scores and their sum for each operation with a non-null card.

    `main_reason` names the highest-scoring component. A missing amount, time or city scores 0.
    """
    profiles = {
        level: warehouse.read(f"habits_by_{level}") for level in _GROUPING_KEYS_BY_LEVEL
    }
    global_stats = profiles["city"].select("city.*").agg(*_sums()).first()
    hot_cards = HotKeys(transactions_df, "card_num")
    enriched_df = _prepare_observations(transactions_df, terminals_df)
    for level, join_keys in _GROUPING_KEYS_BY_LEVEL.items():
        enriched_df = lookup_join(
            enriched_df,
            profiles[level],
            join_keys,
            "left",
            hot_cards if "card_num" in join_keys else None,
        )
    scorers = {
        "amount": _score_amount_anomaly,
        "hour": _score_hour_anomaly,
        "city": _score_city_anomaly,
    }
    scores = {
        f"{name}_score": F.round(zeroifnull(scorer(global_stats)), 4)
        for name, scorer in scorers.items()
    }
    top_component = greatest(
        *(
            expr(f"struct({name}_score as score, '{name}' as reason)")
            for name in scorers
        )
    )
    return (
        enriched_df.withColumns(scores)
        .select("trans_id", "trans_date", "card_num", "amt", "terminal_city", *scores)
        .withColumns(
            {
                "anomaly_score": F.round(expr(" + ".join(scores)), 4),
                "main_reason": top_component["reason"],
            }
        )
    )
