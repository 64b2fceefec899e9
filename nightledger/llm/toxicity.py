"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicon is also learned from the labels, so it adapts to the languages in the corpus. Computing features on the
documents a lexicon was built from would leak their labels to the trees. Training therefore uses out-of-fold features:
each document's features come from a lexicon built without its fold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, lit, pmod

from nightledger.llm.tables import pack_columns, unpack_columns, written
from nightledger.llm.toxicity_features import Lexicon, counted_terms
from nightledger.llm.training import sample_labelled_documents
from nightledger.llm.words import ALPHANUMERIC_CODES, TokenizedTexts, map_text_batches
from nightledger.operators.frames import create_small_df, union_all

REJECT_THRESHOLD = 0.5
MAX_TRAINING_ROWS = 30_000
MAX_LEXICON_TERMS = 50_000
_NUM_FOLDS = 5
# Per-document cap on term frequency. Lexicon terms must exceed it in total, so no single document can add a term.
_MAX_TERM_FREQUENCY = 8
_SHINGLE_WORDS = 5
# With few labels, smaller leaves would overfit to spurious patterns, such as short texts being toxic.
_MIN_LEAF_ROWS = 12
# Isotonic calibration has flat regions. Blending in a little of the uncalibrated probability preserves ranking there.
_TIE_BREAK = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """Model fitted by `train_toxicity`. If `trees` is None, every text scores `base_rate`."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _compute_min_shingle_hashes(texts: list[str]) -> pa.Array:
    tokenized = TokenizedTexts(texts, ALPHANUMERIC_CODES)
    shingles, start_indices = tokenized.shingles(_SHINGLE_WORDS, whole_if_short=True)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, tokenized.owners[start_indices], shingles.view(np.int64))
    return pa.array(min_hashes)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return examples with `text`, `label` and `fold`, deduplicated so that repeated texts don't inflate term weights."""
    sample = sample_labelled_documents(docs, labels, max_rows).withColumn(
        "copy", map_text_batches(_compute_min_shingle_hashes, "bigint")
    )
    sample = written(sample, "labelled")
    deduped_ids = sample.groupBy("copy", "label").agg(expr("min(doc_id) as doc_id"))
    return sample.join(broadcast(deduped_ids), "doc_id", "left_semi").withColumn(
        "fold", pmod("draw", _NUM_FOLDS)
    )


def _count_terms(examples: DataFrame) -> DataFrame:
    """Count each candidate lexicon `term` per fold, in toxic documents (`toxic_N`) and in all documents (`all_N`)."""
    term_frequencies = map_text_batches(
        counted_terms, "struct<term array<bigint>, uses array<bigint>>"
    )
    terms = examples.select("label", "fold", term_frequencies.alias("counted")).select(
        "label", "fold", "counted.*"
    )
    capped_tf = f"least(uses, {_MAX_TERM_FREQUENCY})"
    term_counts = (
        terms.selectExpr("label", "fold", "inline(arrays_zip(term, uses))")
        .groupBy("term")
        .agg(
            expr(f"sum(label * {capped_tf}) as toxic"),
            *(
                expr(f"sum(if(fold = {fold}, label * {capped_tf}, 0)) as toxic_{fold}")
                for fold in range(_NUM_FOLDS)
            ),
            *(
                expr(f"sum(if(fold = {fold}, {capped_tf}, 0)) as all_{fold}")
                for fold in range(_NUM_FOLDS)
            ),
        )
    )
    return written(
        term_counts.where(f"toxic > {_MAX_TERM_FREQUENCY}").drop("toxic"), "term-counts"
    )


def _build_lexicon(
    term_counts: DataFrame, base_rate: float, excluded_fold: int | None = None
) -> Lexicon:
    """Build a lexicon of terms whose fraction of occurrences in toxic documents is closer to 1 than to the base rate.

    Each term's `evidence` is the log-likelihood ratio of that fraction against the base rate.
    """
    folds = [fold for fold in range(_NUM_FOLDS) if fold != excluded_fold]
    toxic_count, total_count = (
        " + ".join(f"{prefix}_{fold}" for fold in folds) for prefix in ("toxic", "all")
    )
    log_likelihood_ratio = f"""
        toxic * ln(toxic / seen / {base_rate}d)
        + coalesce((seen - toxic) * ln((1 - toxic / seen) / {1 - base_rate}d), 0)
    """
    top_terms = (
        term_counts.selectExpr(
            "term", f"{toxic_count} as toxic", f"{total_count} as seen"
        )
        .where(
            f"toxic > {_MAX_TERM_FREQUENCY} and toxic > {(base_rate + 1) / 2}d * seen"
        )
        .selectExpr("term", f"{log_likelihood_ratio} as evidence")
        .orderBy(desc("evidence"), "term")
        .limit(MAX_LEXICON_TERMS)
        .toArrow()
    )
    terms = top_terms["term"].to_numpy().view(np.uint64)
    return Lexicon(np.sort(terms), top_terms["evidence"].to_numpy()[np.argsort(terms)])


def _with_features(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    features = map_text_batches(lexicon.features, "array<double>")
    return df.withColumn("features", features).withColumn(
        "features", array_to_vector(col("features"))
    )


def _with_votes(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias("vote")
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    trees: int = 15,
    max_depth: int = 3,
) -> ToxicityModel:
    """Train on the full `text` of up to `max_rows` documents with a 0/1 `label`, joined on `doc_id`.

    Four folds train the trees and the fifth calibrates them. If the training folds don't contain both classes, the
    model scores every text with the fraction of toxic examples, or 0 if there are no examples.
    """
    examples = _build_training_examples(docs, labels, max_rows)
    base_rate, num_classes = examples.selectExpr(
        "avg(label)", "count(distinct label) filter (where fold > 0)"
    ).first()
    if num_classes < 2:
        return ToxicityModel(base_rate or 0.0)
    term_counts = _count_terms(examples)
    fold_dfs = (
        _with_features(
            examples.where(f"fold = {n}"), _build_lexicon(term_counts, base_rate, n)
        )
        for n in range(_NUM_FOLDS)
    )
    # A single sorted partition makes the model reproducible across clusters, and holds at most `max_rows` small rows.
    features_df = (
        written(union_all(fold_dfs).drop("text"), "features")
        .coalesce(1)
        .sortWithinPartitions("draw", "doc_id")
    )

    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        maxBins=128,
        featureSubsetStrategy="0.5",
        seed=0,
    )
    gbt_model = (
        gbt.setMinInstancesPerNode(_MIN_LEAF_ROWS)
        .setCheckpointInterval(-1)
        .fit(features_df.where("fold > 0"))
    )
    # This identity prior keeps scores close to the uncalibrated probabilities where calibration data is sparse.
    prior = create_small_df(
        docs.sparkSession,
        [(n / 10, n / 10) for n in range(11)],
        "vote double, label double",
    )
    calibration_df = (
        _with_votes(features_df.where("fold = 0"), gbt_model)
        .select("vote", "label")
        .unionByName(prior)
        .coalesce(1)
    )
    calibrator = IsotonicRegression(featuresCol="vote", predictionCol="score").fit(
        calibration_df
    )
    return ToxicityModel(
        base_rate, _build_lexicon(term_counts, base_rate), gbt_model, calibrator
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that a document is toxic, based only on its full `text`. Does not shuffle.

    Null text is treated as empty, and identical texts get identical scores. An existing `score` column is replaced.
    Other columns and duplicate rows are preserved, and empty input produces empty output.
    """
    if model.trees is None:
        return docs.withColumn("score", lit(model.base_rate))
    predictions = _with_votes(
        _with_features(pack_columns(docs, text=docs["text"]), model.lexicon),
        model.trees,
    )
    score = expr(f"score + {_TIE_BREAK}d * (vote - score)")
    return unpack_columns(
        model.calibration.transform(predictions).withColumn("score", score), "score"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Return the rows with a toxicity score below `threshold`, leaving all columns unchanged."""
    return unpack_columns(
        score_toxicity(pack_columns(docs, text=docs["text"]), model).where(
            col("score") < threshold
        )
    )
