"""Logistic regression with weights stored as a table, and its evaluation metrics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, expr, rint

from nightledger.operators.frames import create_small_df
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Release, Snapshot

MIN_REGULARISATION = 0.0002
_INTERCEPT = "(intercept)"
_METRICS_SCHEMA = (
    "scored bigint, positives bigint, mean_score double, area_under_roc double"
)


def quantize(value: Column) -> Column:
    """Round to the nearest 0.25, which limits a log-scale feature to a few dozen distinct values."""
    return rint(4 * value) / 4


@dataclass(frozen=True)
class LogisticModel:
    """The feature weights and intercept of a fitted logistic regression."""

    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> "LogisticModel":
        """Fit a model that predicts the boolean `label_col` from features rounded with `quantize`.

        Identical examples are aggregated and weighted by their count. Every row contributes, but the input
        is scanned once rather than in every iteration.
        """
        weighted_df = materialize(
            train_df.groupBy(
                *feature_cols, expr(f"double({label_col}) as label")
            ).count(),
            "cases",
        )
        positives, negatives = weighted_df.selectExpr(
            "sum(label * count)", "sum((1 - label) * count)"
        ).first()
        if not (positives and negatives):
            return cls(
                {_INTERCEPT: log(((positives or 0) + 1) / ((negatives or 0) + 1))}
            )
        # Keep features on their original log scales: standardising would amplify a feature that is pure noise.
        reg_param = max(MIN_REGULARISATION, 1 / (positives + negatives))
        estimator = LogisticRegression(
            weightCol="count", regParam=reg_param, standardization=False, tol=1e-5
        )
        model = estimator.fit(
            weighted_df.withColumn("features", array_to_vector(array(*feature_cols)))
        )
        weights = dict(zip(feature_cols, model.coefficients, strict=True)) | {
            _INTERCEPT: model.intercept
        }
        # Round for reproducibility: the last digits depend on task completion order.
        return cls({name: round(float(weight), 5) for name, weight in weights.items()})

    @classmethod
    def load(cls, warehouse: Snapshot, table: str) -> "LogisticModel":
        return cls(dict(sorted(warehouse.read(table).collect())))

    def save(self, release: Release, table: str) -> None:
        release.replace(
            table,
            create_small_df(
                release.spark, self.weights.items(), "feature string, weight double"
            ),
        )

    def probability(self) -> Column:
        """Return an expression that computes the predicted probability from the feature columns."""
        terms = (
            f"{weight!r}d * {1 if name == _INTERCEPT else name}"
            for name, weight in self.weights.items()
        )
        return expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def quality(scored_df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return one row of metrics that evaluate scores in [0, 1] against a boolean label.

    `area_under_roc` is the probability that a positive scores higher than a negative. Scores are rounded to four
    decimal places, so the ROC curve has at most 10,001 points regardless of the row count.
    """
    bins = (
        scored_df.groupBy(expr(f"rint({score_col} * 10000) / 10000"))
        .agg(count_if(label_col), F.count("*"))
        .collect()
    )
    positives = negatives = concordant_pairs = score_sum = 0
    for score, bin_positives, count in sorted(bins):
        concordant_pairs += bin_positives * (negatives + (count - bin_positives) / 2)
        positives = positives + bin_positives
        negatives = negatives + count - bin_positives
        score_sum = score_sum + score * count
    total = positives + negatives
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return create_small_df(
        scored_df.sparkSession,
        [(total, positives, score_sum / total if total else None, auc)],
        _METRICS_SCHEMA,
    )
