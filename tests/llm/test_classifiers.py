"""Test both classifiers on held-out data and edge cases. The insults and low-quality texts are synthetic."""

import random
from zlib import crc32

import numpy as np
import pandas as pd
import pytest

from nightledger.llm import queries
from nightledger.llm.byte_network import CHUNK_BYTES, WIDTH, ByteNetwork
from nightledger.llm.quality import score_quality, train_quality
from nightledger.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from nightledger.llm.toxicity_features import FEATURES, Lexicon
from nightledger.llm.training import sample_labelled_documents, select_training_labels
from nightledger.llm.words import ALPHANUMERIC_CODES, TokenizedTexts
from nightledger.operators.frames import create_small_df
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, plan_of

INSULTS = ["zorkhead", "zorkface", "wugwit"]


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, label int")


@pytest.mark.parametrize(
    ("query", "label", "rare", "threshold"),
    [
        (queries.toxicity_scores, "toxic", 1, 0.5),
        (queries.quality_scores, "quality", 0, 0.3),
    ],
)
def test_precision_and_recall_on_held_out_documents(
    spark, data_root, query, label, rare, threshold
):
    scores = query(spark, str(data_root / "sf0.1")).toArrow().to_pandas()
    assert (
        scores.doc_id.is_unique
        and len(scores) == 10_000
        and scores.score.between(0, 1).all()
    )
    assert (scores.predicted == (scores.score >= threshold)).all()
    assert list(scores.held_out) == [
        crc32(str(id).encode()) % 5 == 0 for id in scores.doc_id
    ]
    holdout = scores[scores.held_out].merge(
        pd.read_parquet(data_root / "sf0.1/labels.parquet")
    )
    actual = holdout[label] == rare
    predicted = holdout.predicted == rare
    assert predicted[actual].mean() > 0.9 and actual[predicted].mean() > 0.9
    assert holdout.score.mean() == pytest.approx(holdout[label].mean(), abs=0.02)


def test_training_excludes_invalid_conflicting_and_held_out_labels(spark):
    edge_cases = [(1, 1), (2, 1), (60, None), (61, 7), (99, 1), (None, 1)]
    labels_df = labels(spark, [*((id, id % 2) for id in range(60)), *edge_cases])
    docs_df = documents(spark, [*((id, None) for id in range(62)), (1, "again")])
    sample_df = sample_labelled_documents(
        docs_df, select_training_labels(labels_df, "label"), max_rows=100
    ).drop("draw")
    training_ids = [id for id in range(60) if id != 2 and crc32(str(id).encode()) % 5]
    assert_same_rows(
        sample_df.collect(),
        [(id, id % 2, "again" if id == 1 else "") for id in training_ids],
    )
    assert sample_labelled_documents(docs_df, labels_df, max_rows=10).count() == 10


def test_toxicity_features_match_expected_values():
    lexicon = Lexicon(
        TokenizedTexts(["wugwit"], ALPHANUMERIC_CODES).hashes, np.array([3.0])
    )
    texts = ["you", "WUGWIT, sooo w0rse: a b c d e f You wugwit!?", ""]
    preceding, toxic, empty = (
        dict(zip(FEATURES, row, strict=True))
        for row in lexicon.features(texts).to_pylist()
    )
    assert {name: value for name, value in toxic.items() if value} == {
        "word_hits": 2,
        "word_share": 2 / 11,
        "word_density": 6 / 11,
        "word_evidence": 18,
        "word_peak": 3,
        "listed_share": 2 / 11,
        "second_person_density": 1 / 11,
        "hits_near_second_person": 1,
        "capitals_rate": 7 / 45,
        "punctuation_rate": 4 / 45,
        "exclamation_rate": 2 / 45,
        "obfuscation_rate": 2 / 11,
        "words": 11,
    }
    assert preceding["second_person_density"] == 1 and sum(empty.values()) == 1


def test_lexicon_requires_stem_in_at_least_two_documents(spark):
    suffixes = {
        0: " zorkhead zorkface zorknose" * 2,
        4: " zorkling zorkwit zorkbag" * 2,
        8: " wugwit" * 1000,
    }
    docs_df = documents(
        spark, {id: random_text(id, 40) + suffixes.get(id, "") for id in range(40)}
    )
    model = train_toxicity(
        docs_df, labels(spark, [(id, int(id % 4 == 0)) for id in range(40)]), trees=1
    )
    rows = model.lexicon.features(["zorkish", "wugwit"]).to_pylist()
    assert [
        row[FEATURES.index("word_hits")] + row[FEATURES.index("stem_hits")]
        for row in rows
    ] == [1, 0]


def test_toxicity_scoring_handles_edge_cases(spark):
    rng = random.Random(1)
    toxic = {id: int(id % 4 == 0) for id in range(400)}
    texts = {
        id: f"{random_text(id, 40)} {' you '.join(rng.choices(INSULTS, k=2 * toxic[id]))}"
        for id in toxic
    }
    model = train_toxicity(
        with_clashing_columns(documents(spark, texts)), labels(spark, toxic.items())
    )
    edge_cases = [
        None,
        "",
        "😀\0",
        *[random_text(999, 40)] * 2,
        "ZORKHEAD, you Wugwit",
        "calm " * 500_000 + "zorkface you wugwit",
    ]
    docs_df = with_clashing_columns(
        documents(spark, [(None, text) for text in edge_cases]), "score", "probability"
    )
    rows = score_toxicity(docs_df, model).collect()
    assert [row.score >= 0.5 for row in rows] == [False] * 5 + [True] * 2
    assert rows[0].score == rows[1].score and rows[3] == rows[4]
    assert_clashing_columns_preserved(rows)
    assert (
        drop_toxic(docs_df, model).collect() == docs_df.take(5)
        and score_toxicity(docs_df.limit(0), model).isEmpty()
    )
    assert (
        "Exchange" not in (plan := plan_of(drop_toxic(docs_df, model)))
        and plan.count(") ArrowEvalPython") == 1
    )


def test_quality_scoring_handles_edge_cases(spark):
    texts = {
        id: random_text(id, 30)
        + " $$$ ###" * (id % 3 == 0)
        + " "
        + random_text(-id, id % 60)
        for id in range(200)
    }
    labels_df = labels(spark, [(id, int(id % 3 > 0)) for id in texts])
    network = train_quality(with_clashing_columns(documents(spark, texts)), labels_df)
    edge_cases = [
        None,
        "",
        random_text(999, 100_000),
        random_text(999, 100_000),
        random_text(999, 100_000) + " $$$ ###",
    ]
    docs_df = with_clashing_columns(
        documents(spark, [(None, text) for text in edge_cases]), "score"
    )
    rows = score_quality(docs_df, network).collect()
    assert (
        rows[0].score == rows[1].score
        and rows[2] == rows[3]
        and rows[4].score < rows[3].score > 0.9
    )
    assert_clashing_columns_preserved(rows)
    assert score_quality(docs_df.limit(0), network).isEmpty()


@pytest.mark.parametrize(("given", "toxicity"), [([], 0), ([(1, 1)], 1)])
def test_training_handles_zero_or_one_label(spark, given, toxicity):
    docs_df = documents(spark, {1: None})
    labels_df = labels(spark, given)
    assert (
        score_toxicity(docs_df, train_toxicity(docs_df, labels_df)).first().score
        == toxicity
    )
    assert (
        0.5
        <= score_quality(docs_df, train_quality(docs_df, labels_df, steps=5))
        .first()
        .score
        <= 1
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(
        *(
            layer + rng.normal(0, 0.1, layer.shape)
            for layer in ByteNetwork.untrained(rng)
        )
    )
    texts = [b"", b"abc" * 200, random_text(1, 100).encode()]
    targets = np.array([1, 0, 1])
    for index, gradient in enumerate(network.gradient(texts, targets)):
        step = rng.normal(0, 1e-7, gradient.shape)
        perturbed = (
            network._replace(**{network._fields[index]: network[index] + sign * step})
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            -np.log(np.abs(1 - targets - net.probabilities(texts))).mean()
            for net in perturbed
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_network_detects_pattern_at_every_offset():
    network = ByteNetwork(
        *map(np.zeros_like, ByteNetwork.untrained(np.random.default_rng(1)))
    )
    (
        network.filters[:, ord("#"), 0],
        network.dense[0, 0],
        network.dense_bias[0],
        network.output[:],
    ) = (1, 1, 1 - WIDTH, 5)
    length = 3 * CHUNK_BYTES
    positives = [
        b" " * offset + b"#" * WIDTH + b" " * (length - offset)
        for offset in range(length + 1)
    ]
    near_misses = [text.replace(b"#", b" ", 1) for text in positives]
    assert network.probabilities(positives).min() > 0.99 and set(
        network.probabilities(near_misses)
    ) == {0.5}
