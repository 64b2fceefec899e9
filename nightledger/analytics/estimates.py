"""Approximate aggregates using sketches: fixed-size summaries built per task and merged without rescanning rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

# Retains the 4096 smallest hashes: exact up to that many cards, with a standard error of 1.6% beyond that.
CARD_SKETCH_BITS = 12

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
# Rank error is below 0.0001 with 99% confidence.
QUANTILE_SKETCH_SIZE = 32_768

HEAVY_HITTER_MIN_SHARE = 0.001

# Merge sketches in two stages, so no task reads more than a thousand of them for a million input partitions.
_PARTITION_GROUP_EXPR = "spark_partition_id() div 1000 as splits"


def build_daily_card_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count and a distinct-card sketch per file date and terminal.

    Theta sketches are used because they depend only on the set of cards. A HyperLogLog estimate would also
    depend on input order.
    """
    return (
        transactions.where("card_num is not null and terminal is not null")
        .groupBy("file_date", "terminal")
        .agg(
            expr("count(*) as transactions"),
            # Hash first, because the sketch would otherwise ignore empty strings.
            expr(f"theta_sketch_agg(xxhash64(card_num), {CARD_SKETCH_BITS}) as cards"),
        )
    )


def _merge_sketches(sketches: DataFrame, level: str, *keys: str) -> DataFrame:
    return sketches.groupBy(lit(level).alias("level"), *keys).agg(
        expr("sum(transactions) as transactions"),
        expr(f"theta_union_agg(cards, {CARD_SKETCH_BITS}) as cards"),
    )


def active_cards(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cards per terminal, per day and overall from the output of `build_daily_card_sketches`."""
    daily_sketches = _merge_sketches(sketches, "day", "file_date")
    return (
        _merge_sketches(sketches, "terminal", "terminal")
        .unionByName(daily_sketches, allowMissingColumns=True)
        .unionByName(_merge_sketches(daily_sketches, "all"), allowMissingColumns=True)
        .selectExpr(
            "level",
            "terminal",
            "file_date",
            "transactions",
            "theta_sketch_estimate(cards) as approx_cards",
        )
    )


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of the amount per operation type and result.

    The KLL sketch stores integer cents, so every estimate is an amount present in the data. `percentile_approx`
    uses floating point, which can't represent the largest amounts exactly.
    """
    quantile_exprs = (
        f"cast(kll_sketch_get_quantile_bigint(cents, {rank}d) * 0.01 as decimal(18,2)) as {name}"
        for name, rank in QUANTILES.items()
    )
    return (
        transactions.where("amt is not null")
        .selectExpr("oper_type", "oper_result", "amt", _PARTITION_GROUP_EXPR)
        .groupBy("oper_type", "oper_result", "splits")
        .agg(
            expr("count(*) as transactions"),
            expr("min(amt) as min_amt"),
            expr("max(amt) as max_amt"),
            expr(
                f"kll_sketch_agg_bigint(bigint(amt * 100), {QUANTILE_SKETCH_SIZE}) as cents"
            ),
        )
        .groupBy("oper_type", "oper_result")
        .agg(
            expr("sum(transactions) as transactions"),
            expr("min(min_amt) as min_amt"),
            expr("max(max_amt) as max_amt"),
            expr(f"kll_merge_agg_bigint(cents, {QUANTILE_SKETCH_SIZE}) as cents"),
        )
        .selectExpr(
            "oper_type",
            "oper_result",
            "transactions",
            "min_amt",
            *quantile_exprs,
            "max_amt",
        )
    )


def frequent_rejects(
    transactions: DataFrame, share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find heavy hitters: every card and terminal with at least `share` of the rejects, and none below half that.

    A sketch that tracks m items has a count error of at most 3.5 / m of the total. The sketch is sized to keep
    this below a quarter of `share`, and the filter threshold is three quarters of `share`.
    """
    max_items = round(16 / share)
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {round(2 / share)})) as (key_value, approx_rejects)"
    return (
        transactions.where("oper_result = 'REJECT'")
        .selectExpr(
            "stack(2, 'card', card_num, 'terminal', terminal) as (key_type, value)"
        )
        .where("value is not null")
        .selectExpr("*", _PARTITION_GROUP_EXPR)
        .groupBy("key_type", "splits")
        .agg(
            expr("count(*) as rejects"),
            expr(f"approx_top_k_accumulate(value, {max_items}) as sketch"),
        )
        .groupBy("key_type")
        .agg(
            expr("sum(rejects) as total_rejects"),
            expr(f"approx_top_k_combine(sketch, {max_items}) as sketch"),
        )
        .selectExpr("key_type", top_k_expr, "total_rejects")
        .where(f"approx_rejects >= {0.75 * share}d * total_rejects")
    )
