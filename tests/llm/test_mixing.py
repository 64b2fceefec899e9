"""Test raking against a dense reference implementation and check that samples meet their targets."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from nightledger.llm import mixing
from nightledger.llm.mixing import WeightedTarget, TemperatureTarget, mix_to_targets
from nightledger.llm.topics import with_topic
from nightledger.operators.frames import create_small_df
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import plan_of

TARGETS = {"source": [1, 1, 1], "lang": [3, 2], "topic": [1, 2, 1, 1]}


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus skewed toward source 0, with language and topic both correlated with source."""
    rng = np.random.default_rng(1)
    sources = rng.choice(3, 30_000, p=[0.7, 0.2, 0.1])
    langs = rng.random(30_000) < 0.2 + 0.2 * sources
    topics = (rng.binomial(3, 0.4, 30_000) + sources) % 4
    rows = np.stack(
        [np.arange(30_000), sources, langs, topics, rng.integers(1, 200, 30_000)],
        axis=1,
    )
    return create_small_df(
        spark,
        rows.tolist(),
        "doc_id bigint, source int, lang int, topic int, length int",
    )


def run_mix_to_targets(corpus, targets, keep_share, **options):
    return (
        mix_to_targets(corpus, targets, keep_share, col("length"), **options)
        .toArrow()
        .to_pandas()
    )


def to_target_shares(targets):
    return {
        name: WeightedTarget(dict(zip("0123", weights, strict=False)))
        for name, weights in targets.items()
    }


def test_probabilities_match_reference_raking(corpus):
    docs = run_mix_to_targets(corpus, to_target_shares(TARGETS), 0.05, tolerance=1e-9)
    tokens = docs.groupby(list(TARGETS)).n_tokens.sum().to_numpy().reshape(3, 2, 4)
    fitted = tokens.astype(float)
    for axis, weights in [*enumerate(TARGETS.values())] * 200:
        marginal = fitted.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        fitted *= (
            np.reshape(weights, marginal.shape)
            / sum(weights)
            * 0.05
            * tokens.sum()
            / marginal
        )
    assert docs.probability.to_numpy() == pytest.approx(
        (fitted / tokens)[docs.source, docs.lang, docs.topic]
    )


def test_sample_meets_all_targets_with_saturated_cells(corpus):
    docs = run_mix_to_targets(corpus, to_target_shares(TARGETS), 0.25)
    assert docs.probability.max() == 1
    for name, weights in TARGETS.items():
        expected = np.array(weights) / sum(weights) * 0.25 * docs.n_tokens.sum()
        assert list(
            (docs.n_tokens * docs.probability).groupby(docs[name]).sum()
        ) == pytest.approx(expected, rel=1e-3)
        assert list(
            (docs.n_tokens * docs.sampled).groupby(docs[name]).sum()
        ) == pytest.approx(expected, rel=0.08)
    repartitioned = run_mix_to_targets(
        corpus.repartition(3), to_target_shares(TARGETS), 0.25
    )
    assert set(repartitioned.doc_id[repartitioned.sampled]) == set(
        docs.doc_id[docs.sampled]
    )


def test_temperature_sampling_sets_per_value_targets_at_high_cardinality(
    spark, as_if_large
):
    lengths = np.array([75_000, *(100 + i % 100 for i in range(999))])
    rows = [(id, id or None, length) for id, length in enumerate(lengths.tolist())]
    corpus = create_small_df(spark, rows, "doc_id bigint, source int, length int")
    docs = run_mix_to_targets(
        corpus, {"source": TemperatureTarget(0.5)}, 0.5
    ).sort_values("doc_id")
    target_tokens = lengths**0.5 / (lengths**0.5).sum() * 0.5 * lengths.sum()
    assert docs.probability.to_numpy() == pytest.approx(target_tokens / lengths)


def test_temperature_sampling_caps_targets_at_available_tokens(corpus):
    docs = run_mix_to_targets(corpus, {"source": TemperatureTarget(0)}, 0.45)
    first, second, smallest = (
        (docs.n_tokens * docs.probability).groupby(docs.source).sum()
    )
    assert smallest == pytest.approx(
        docs.n_tokens[docs.source == 2].sum()
    ) and first == pytest.approx(second)
    assert first + second + smallest == pytest.approx(0.45 * docs.n_tokens.sum())


def test_infeasible_target_samples_all_matching_documents_and_warns(corpus):
    with pytest.warns(UserWarning, match="can't meet"):
        docs = run_mix_to_targets(
            corpus, {"source": WeightedTarget({"2": 1, "absent": 5})}, 0.5
        )
    assert (docs.sampled == (docs.source == 2)).all()


def test_handles_nulls_long_texts_duplicate_rows_and_extra_columns(spark, monkeypatch):
    step_dfs, write = [], mixing.written
    monkeypatch.setattr(
        mixing, "written", lambda df, label: step_dfs.append(df) or write(df, label)
    )
    rows = [
        (1, "a " * 300_000, "s"),
        *[(2, "a " * 50_000, None)] * 2,
        (None, None, "s"),
        (3, "", "t"),
    ]
    docs = with_clashing_columns(
        create_small_df(spark, rows, "doc_id bigint, text string, source string"),
        "probability",
    )
    step_dfs.append(
        mix_to_targets(
            with_topic(docs),
            {"source": TemperatureTarget(0), "topic": TemperatureTarget(1)},
            0.3,
        )
    )
    actual = step_dfs[-1].drop("text").collect()
    assert [row.n_tokens for row in actual] == [300_000, 50_000, 50_000, 0, 0]
    assert [row.probability for row in actual] == pytest.approx(
        [0.2, 0.6, 0.6, 0.2, 0]
    ) and actual[1] == actual[2]
    assert_clashing_columns_preserved(actual)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(map(plan_of, step_dfs))
    )
    assert mix_to_targets(
        docs.limit(0), {"source": TemperatureTarget(0.5)}, 0.3
    ).isEmpty()


def test_assigns_first_matching_topic(spark):
    docs = with_topic(
        documents(
            spark, enumerate(["See HTTP://x. Copyright", "see www.x", "nothing", None])
        )
    )
    assert [row.topic for row in docs.collect()] == [
        "legal",
        "web",
        "general",
        "general",
    ]
