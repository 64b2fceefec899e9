"""Card segmentation with k-means, so that alert thresholds can differ by segment."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from nightledger.operators.frames import create_small_df
from nightledger.session import run_concurrently
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Release, Snapshot

MODEL_TABLE = "segment_model"
FEATURES = ("activity", "typical_amt", "reject_share")
NUM_SEGMENTS = 4
# k-means finds only a local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)

_MODEL_SCHEMA = "feature string, mean double, factor double, centres array<double>"
_FEWEST_TASKS = 8
_CARDS_PER_FURTHER_TASK = 100_000
# Floating-point sums vary in their last digits between runs; rounding keeps the saved model reproducible.
_ROUNDING_DIGITS = 6


def card_features(transactions_df: DataFrame) -> DataFrame:
    """Compute each card's log operation count, mean log amount and reject rate."""
    grouped_by_card = transactions_df.where(
        "card_num is not null and amt is not null"
    ).groupBy("card_num")
    features_df = grouped_by_card.agg(
        expr("ln(1 + count(*)) as activity"),
        expr("avg(ln(1 + abs(double(amt)))) as typical_amt"),
        expr("count_if(oper_result = 'REJECT') / count(*) as reject_share"),
    )
    return materialize(features_df, "card-features")


def _scale_feature(feature: str, mean: float, factor: float) -> str:
    return f"({feature} - {mean!r}d) * {factor!r}d"


def train(release: Release, features_df: DataFrame) -> None:
    """Fit k-means and save the scaling parameters and cluster centres per feature. Segment 0 is the least active."""
    stat_exprs = (f"struct(avg({name}), stddev_pop({name}))" for name in FEATURES)
    card_count, *feature_stats = features_df.selectExpr("count(*)", *stat_exprs).first()
    scaling = [
        (
            name,
            round(mean or 0.0, _ROUNDING_DIGITS),
            round(1 / stddev, _ROUNDING_DIGITS) if (stddev or 0) > 1e-9 else 0.0,
        )
        for name, (mean, stddev) in zip(FEATURES, feature_stats, strict=True)
    ]
    centres = [[0.0] * len(FEATURES)]
    if card_count:
        # Initial centres are sampled by row position, so partitioning and order must not depend on the storage layout.
        num_partitions = _FEWEST_TASKS + card_count // _CARDS_PER_FURTHER_TASK
        sorted_df = features_df.repartition(
            num_partitions, "card_num"
        ).sortWithinPartitions("card_num")
        scaled_features = array(*(expr(_scale_feature(*params)) for params in scaling))
        vectors_df = sorted_df.select(
            array_to_vector(scaled_features).alias("features")
        )
        # The block solver fails when there are fewer distinct feature vectors than segments.
        make_estimator = partial(
            KMeans, k=NUM_SEGMENTS, tol=0.01, maxIter=40, solver="row"
        )
        fit_jobs = (
            partial(make_estimator(seed=seed).fit, vectors_df) for seed in SEEDS
        )
        best_model = min(
            run_concurrently(release.spark, *fit_jobs),
            key=lambda model: round(model.summary.trainingCost / card_count, 4),
        )
        centres = sorted(
            centre.round(_ROUNDING_DIGITS).tolist()
            for centre in best_model.clusterCenters()
        )
    model_rows = [
        (*params, [centre[i] for centre in centres]) for i, params in enumerate(scaling)
    ]
    release.replace(
        MODEL_TABLE, create_small_df(release.spark, model_rows, _MODEL_SCHEMA)
    )


def assign(warehouse: Snapshot, features_df: DataFrame) -> DataFrame:
    """Assign each card to the `segment` with the nearest saved cluster centre."""
    model_rows = sorted(warehouse.read(MODEL_TABLE).collect())
    distances = (
        " + ".join(
            f"pow({_scale_feature(row.feature, row.mean, row.factor)} - {row.centres[segment]!r}d, 2)"
            for row in model_rows
        )
        for segment in range(len(model_rows[0].centres))
    )
    candidates = (
        f"struct({distance} as distance, {segment} as segment)"
        for segment, distance in enumerate(distances)
    )
    return features_df.withColumn(
        "segment", expr(f"array_min(array({', '.join(candidates)})).segment")
    )
