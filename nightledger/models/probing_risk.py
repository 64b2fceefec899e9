"""Predict which cards will be probed in the coming week.

Training examples are built leave-one-week-out: the label is whether rule 4 flagged the card in a given week, and
the features come from all other weeks. The model then predicts the same label for the week ahead.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    struct,
)

from nightledger.fraud.probing import find_probing_matches
from nightledger.models.logistic import LogisticModel, quantize
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Release, Snapshot

WEIGHTS_TABLE = "probing_model"

_COUNTS = ("operations", "rejects", "matches")
_FEATURES = {
    "activity": "ln(1 + operations)",
    "reject_odds": "ln((rejects + 1) / (operations - rejects + 8))",
    "was_probed": "int(matches > 0)",
    "times_probed": "ln(1 + matches)",
}


def _with_features(history_df: DataFrame) -> DataFrame:
    return history_df.withColumns(
        {name: quantize(expr(sql)) for name, sql in _FEATURES.items()}
    )


def card_histories(transactions_df: DataFrame, as_of_date: date) -> DataFrame:
    """Count each card's operations, rejects and rule 4 matches, both in total and per week (`weeks`)."""
    matches_df = find_probing_matches(transactions_df, keep=["file_date"])
    operations_df = transactions_df.selectExpr(
        "card_num",
        "file_date",
        "true as operations",
        "oper_result = 'REJECT' as rejects",
    )
    matches_df = matches_df.selectExpr("card_num", "file_date", "true as matches")
    events_df = operations_df.unionByName(matches_df, allowMissingColumns=True).where(
        "card_num is not null"
    )
    weeks_ago = expr(f"datediff(date'{as_of_date}' - 1, file_date) div 7 as weeks_ago")
    weekly_df = events_df.groupBy("card_num", weeks_ago).agg(
        *(count_if(name).alias(name) for name in _COUNTS)
    )
    weekly_df = materialize(weekly_df, "card-weeks")
    # Zero-fill inactive weeks, which are also training examples. The number of calendar weeks bounds the array size.
    idle_week = struct(*(expr(f"0L as {name}") for name in _COUNTS))
    idle_weeks = array_repeat(
        idle_week,
        (weekly_df.select("weeks_ago").distinct().count() - count("*")).cast("int"),
    )
    weeks = concat(collect_list(struct(*_COUNTS)), idle_weeks).alias("weeks")
    totals = (F.sum(name).alias(name) for name in _COUNTS)
    return materialize(
        weekly_df.groupBy("card_num").agg(*totals, weeks), "card-histories"
    )


def train(release: Release, histories_df: DataFrame) -> None:
    """Train on the output of `card_histories` and save the weights."""
    leave_one_out_df = histories_df.selectExpr(
        "*", "explode(weeks) as week"
    ).selectExpr(
        "week.matches > 0 as probed",
        *(f"{name} - week.{name} as {name}" for name in _COUNTS),
    )
    train_df = _with_features(leave_one_out_df.where("operations > 0"))
    LogisticModel.fit(train_df, list(_FEATURES), "probed").save(release, WEIGHTS_TABLE)


def score(warehouse: Snapshot, histories_df: DataFrame) -> DataFrame:
    """Return each card's `past_transactions` and the `risk_score` predicted by the saved model."""
    risk_score = (
        LogisticModel.load(warehouse, WEIGHTS_TABLE).probability().alias("risk_score")
    )
    return _with_features(histories_df).select(
        "card_num", col("operations").alias("past_transactions"), risk_score
    )


def with_outcome(scores_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Add the ground-truth `probed` label, computed from the holdout transactions only."""
    probed_df = (
        find_probing_matches(holdout_df)
        .selectExpr("card_num", "true as probed")
        .distinct()
    )
    labelled_df = scores_df.join(probed_df, "card_num", "left")
    return labelled_df.selectExpr(
        "card_num", "past_transactions", "probed is true as probed", "risk_score"
    )
