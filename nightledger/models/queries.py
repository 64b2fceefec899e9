"""Entry points that run the models on a folder of Parquet tables.

Each publishes its model and scores together in `warehouse_dir`, or in a temporary warehouse if none is given.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightledger.models import anomalies, probing_risk, rejects, segments
from nightledger.models.logistic import quality
from nightledger.plans.opening import open_warehouse
from nightledger.session import run_concurrently
from nightledger.sources.transaction_text import data_lines, filter_well_formed
from nightledger.storage.scratch import materialize

# The first `file_date` that is held out from training.
DEFAULT_CUTOFF = date(2024, 3, 21)


def _split_at_cutoff(
    transactions_df: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    return transactions_df.where(col("file_date") < cutoff), transactions_df.where(
        col("file_date") >= cutoff
    )


def reject_risk_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train the reject model, score operations on or after the cutoff, and publish evaluation metrics."""
    tables, warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    train_df, holdout_df = _split_at_cutoff(
        rejects.label_operations(tables.read("fact_transactions")), cutoff
    )
    output_cols = (
        "trans_id",
        "trans_date",
        "card_num",
        "amt",
        "rejected",
        "reject_probability",
    )
    with warehouse.release() as release:
        rejects.train(release, train_df)
        scores_df = release.replace(
            "reject_scores", rejects.score(release, holdout_df).select(*output_cols)
        )
        release.replace(
            "reject_model_quality", quality(scores_df, "rejected", "reject_probability")
        )
    return scores_df


def probing_risk_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Score each card's risk of being probed on or after the cutoff, and publish metrics against actual matches."""
    tables, warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    train_df, holdout_df = _split_at_cutoff(tables.read("fact_transactions"), cutoff)
    histories_df = probing_risk.card_histories(train_df, cutoff)
    with warehouse.release() as release:
        probing_risk.train(release, histories_df)
        scores_df = probing_risk.with_outcome(
            probing_risk.score(release, histories_df), holdout_df
        )
        scores_df = release.replace("probing_scores", scores_df)
        release.replace(
            "probing_model_quality", quality(scores_df, "probed", "risk_score")
        )
    return scores_df


def card_segments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster the cards into four segments by activity, typical amount and reject rate."""
    tables, warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    features_df = segments.card_features(tables.read("fact_transactions"))
    with warehouse.release() as release:
        segments.train(release, features_df)
        return release.replace("card_segments", segments.assign(release, features_df))


def card_anomaly_scores(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build card profiles from the fact table and compute anomaly scores for the pending operations."""
    tables, warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    pending_df = filter_well_formed(data_lines(tables.read("transaction_lines")))
    terminals_df = tables.read("dim_terminals")
    with warehouse.release() as release:
        operations_df, _ = run_concurrently(
            spark,
            lambda: materialize(
                pending_df.select(
                    "trans_id", "trans_date", "card_num", "amt", "terminal"
                ),
                "waiting",
            ),
            lambda: anomalies.build_card_profiles(
                release, tables.read("fact_transactions"), terminals_df
            ),
        )
        return release.replace(
            "anomaly_scores", anomalies.score(release, operations_df, terminals_df)
        )
