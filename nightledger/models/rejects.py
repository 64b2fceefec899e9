"""Predict the probability that an operation is rejected, to help identify unexpected outcomes.

Features come from the amount, the hour, and historical statistics per card, terminal and operation type.
To avoid target leakage, the model never uses the outcome of any row being scored.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, ln, struct

from nightledger.models.logistic import LogisticModel, quantize
from nightledger.operators.skew import HotKeys, lookup_join
from nightledger.session import run_concurrently
from nightledger.storage.warehouse import Release, Snapshot

WEIGHTS_TABLE = "reject_model"
# Pseudo-count for smoothing: each key's history is treated as if it had this many extra globally average operations.
PRIOR_OPERATIONS = 20
NIGHT_ENDS_AT_HOUR = 6

_HISTORY_KEYS = ("card_num", "terminal", "oper_type")
_FEATURES = (
    "size",
    "size_for_card",
    "at_night",
    *(f"{key}_odds" for key in _HISTORY_KEYS),
)


def label_operations(transactions_df: DataFrame) -> DataFrame:
    """Filter to successful or rejected operations and add the boolean `rejected` label."""
    completed_df = transactions_df.where("oper_result in ('SUCCESS', 'REJECT')")
    return completed_df.withColumn("rejected", col("oper_result") == "REJECT")


def _log_amount() -> Column:
    """Return the quantized log amount, or null if the amount is missing."""
    return quantize(expr("ln(1 + abs(double(amt)))"))


def _build_aggregate_inputs() -> dict[str, Column]:
    """Return the per-operation expressions that are summed to build the historical statistics."""
    return {
        "successes": expr("int(not rejected)"),
        "rejects": expr("int(rejected)"),
        "amounts": expr("int(amt is not null)"),
        "sizes": coalesce(_log_amount(), lit(0)),
    }


def _save_history_stats(release: Release, operations: DataFrame, key: str) -> None:
    stats = struct(
        *(F.sum(value).alias(name) for name, value in _build_aggregate_inputs().items())
    )
    release.replace(
        f"{WEIGHTS_TABLE}_by_{key}",
        operations.groupBy(key).agg(stats.alias(f"{key}_record")),
    )


def _compute_global_averages(type_stats_df: DataFrame) -> tuple[float, float]:
    """Return the global reject rate, Laplace-smoothed to avoid 0 and 1, and the global mean log amount."""
    reject_rate = "coalesce((sum(rejects) + 1) / (sum(successes + rejects) + 2), 0.5)"
    mean_log_amount = "coalesce(try_divide(sum(sizes), sum(amounts)), 0)"
    return (
        type_stats_df.select("oper_type_record.*")
        .selectExpr(reject_rate, mean_log_amount)
        .first()
    )


def _with_features(
    warehouse: Snapshot, operations: DataFrame, training: bool
) -> DataFrame:
    """Add the feature columns. When `training`, use leave-one-out statistics to avoid target leakage."""
    stats_by_key = {
        key: warehouse.read(f"{WEIGHTS_TABLE}_by_{key}") for key in _HISTORY_KEYS
    }
    reject_rate, mean_log_amount = _compute_global_averages(stats_by_key["oper_type"])
    row_contributions = _build_aggregate_inputs() if training else {}

    def get_total(key: str, name: str) -> Column:
        return coalesce(
            col(f"{key}_record.{name}") - row_contributions.get(name, 0), lit(0)
        )

    def compute_log_odds_ratio(key: str) -> Column:
        rejects = get_total(key, "rejects") / reject_rate
        successes = get_total(key, "successes") / (1 - reject_rate)
        return ln((rejects + PRIOR_OPERATIONS) / (successes + PRIOR_OPERATIONS))

    log_amount = coalesce(_log_amount(), lit(mean_log_amount))
    features = {
        "size": log_amount - mean_log_amount,
        "size_for_card": log_amount
        - (get_total("card_num", "sizes") + mean_log_amount)
        / (get_total("card_num", "amounts") + 1),
        "at_night": expr(f"if(hour(trans_date) < {NIGHT_ENDS_AT_HOUR}, 1, 0)"),
    } | {f"{key}_odds": compute_log_odds_ratio(key) for key in _HISTORY_KEYS}
    joined_df = operations
    for key, stats_df in stats_by_key.items():
        joined_df = lookup_join(
            joined_df, stats_df, key, "left", HotKeys(operations, key)
        )
    return joined_df.select(
        *operations.columns,
        *(quantize(features[name]).alias(name) for name in _FEATURES),
    )


def train(release: Release, labelled_df: DataFrame) -> None:
    """Train on the output of `label_operations`, and save the historical statistics and the weights."""
    run_concurrently(
        release.spark,
        *(
            partial(_save_history_stats, release, labelled_df, key)
            for key in _HISTORY_KEYS
        ),
    )
    train_df = _with_features(
        release,
        labelled_df.select(*_HISTORY_KEYS, "trans_date", "amt", "rejected"),
        training=True,
    )
    LogisticModel.fit(train_df, _FEATURES, "rejected").save(release, WEIGHTS_TABLE)


def score(warehouse: Snapshot, operations: DataFrame) -> DataFrame:
    """Add the saved model's `reject_probability`. Unseen cards, terminals and types fall back to global averages."""
    probability = (
        LogisticModel.load(warehouse, WEIGHTS_TABLE)
        .probability()
        .alias("reject_probability")
    )
    return _with_features(warehouse, operations, training=False).select(
        *operations.columns, probability
    )
