"""Tests for model accuracy on holdout data and for the absence of data leakage."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from nightledger.models import probing_risk, queries
from nightledger.models.queries import DEFAULT_CUTOFF
from nightledger.session import run_concurrently
from tests.files import line
from tests.support import (
    frame,
    make_transaction_lines,
    make_transaction,
    run_sql,
    collect_as_strings,
    write_tables,
)


def area_under_roc(labels, scores):
    labels = np.asarray(labels, bool)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def read_rows(input_dir, table="fact_transactions"):
    return pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()


@pytest.fixture(scope="module")
def other_future_dir(sample_dir, tmp_path_factory):
    """Write the sample transactions in reverse order, swapping SUCCESS and REJECT on or after the cutoff."""
    rows = read_rows(sample_dir)[::-1]
    flipped_results = {"SUCCESS": "REJECT", "REJECT": "SUCCESS"}
    for row in rows:
        if row["file_date"] >= DEFAULT_CUTOFF:
            row["oper_result"] = flipped_results.get(row["oper_result"])
    return write_tables(tmp_path_factory.mktemp("future"), fact_transactions=rows)


def test_reject_model_predicts_rejects_without_label_leakage(
    spark, sample_dir, other_future_dir, warehouse
):
    scored_df = queries.reject_risk_model(spark, sample_dir, warehouse.uri)
    scores = scored_df.toArrow().to_pandas()
    labels = [
        row["oper_result"]
        for row in read_rows(sample_dir)
        if row["file_date"] >= DEFAULT_CUTOFF
    ]
    assert ((~scores.rejected).sum(), scores.rejected.sum()) == (
        labels.count("SUCCESS"),
        labels.count("REJECT"),
    )
    auc = area_under_roc(scores.rejected, scores.reject_probability)
    assert auc > 0.7 and scores.reject_probability.between(0, 1).all()
    assert scores.reject_probability.mean() == pytest.approx(
        scores.rejected.mean(), abs=0.02
    )
    assert warehouse.read(
        "reject_model_quality"
    ).first().area_under_roc == pytest.approx(auc, abs=0.001)
    assert collect_as_strings(scored_df.drop("rejected")) == collect_as_strings(
        queries.reject_risk_model(spark, other_future_dir).drop("rejected")
    )


def test_probing_model_predicts_probed_cards(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    scores = queries.probing_risk_model(spark, input_dir).toArrow().to_pandas()
    assert (
        scores.probed.sum() >= 100
        and area_under_roc(scores.probed, scores.risk_score) > 0.75
    )
    history_clause = f"from fact_transactions where file_date < '{DEFAULT_CUTOFF}' and card_num is not null"
    _, counts = run_sql(
        input_dir, f"select card_num, count(*) {history_clause} group by all"
    )
    assert dict(zip(scores.card_num, scores.past_transactions, strict=True)) == dict(
        counts
    )


def test_probing_scores_do_not_depend_on_holdout_results(
    spark, sample_dir, other_future_dir
):
    baseline_df, flipped_df = (
        queries.probing_risk_model(spark, input_dir).drop("probed")
        for input_dir in (sample_dir, other_future_dir)
    )
    assert collect_as_strings(baseline_df) == collect_as_strings(flipped_df)


def test_card_histories_have_one_training_example_per_week(spark):
    probing_rows = [
        make_transaction(
            "ann", f"2024-02-01 10:0{n}", "REJECT" if n else "SUCCESS", 90 - n
        )
        for n in range(4)
    ]
    weekly_rows = [
        make_transaction("bob", f"2024-03-{day:02d} 10:00") for day in (1, 8, 15)
    ]
    histories_df = probing_risk.card_histories(
        frame(spark, "fact_transactions", probing_rows + weekly_rows), DEFAULT_CUTOFF
    )
    assert {card.card_num: sorted(card.weeks) for card in histories_df.collect()} == {
        "ann": [(0, 0, 0)] * 3 + [(4, 3, 1)],
        "bob": [(0, 0, 0)] + [(1, 0, 0)] * 3,
    }


def test_probed_label_uses_only_holdout_rows(spark, tmp_path):
    def make_probing_rows(card, first_file_date):
        first_row = make_transaction(
            card, "2024-03-20 23:50", file_date=first_file_date
        )
        return [
            first_row,
            *(
                make_transaction(card, f"2024-03-21 00:0{n}", "REJECT", 90 - n)
                for n in range(3)
            ),
        ]

    rows = [
        *make_probing_rows("ann", "2024-03-20"),
        *make_probing_rows("bob", "2024-03-21"),
        *make_probing_rows("new", "2024-03-21"),
    ]
    rows.append(make_transaction("bob", None))
    scores_df = queries.probing_risk_model(
        spark, write_tables(tmp_path, fact_transactions=rows)
    )
    assert collect_as_strings(scores_df, "card_num", "probed") == [
        ("ann", "False"),
        ("bob", "True"),
    ]


def test_segments_are_compact_and_independent_of_row_order(spark, data_dir, tmp_path):
    segments_df = queries.card_segments(spark, data_dir)
    cards = segments_df.toArrow().to_pandas()
    features = cards[["activity", "typical_amt", "reject_share"]]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(cards.segment).mean()
    squared_distances = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and (squared_distances.argmin(axis=1) == cards.segment).mean() > 0.95
    )
    assert (
        squared_distances[cards.index, cards.segment].sum()
        < 0.6 * (standardized**2).to_numpy().sum()
    )
    reversed_dir = write_tables(tmp_path, fact_transactions=read_rows(data_dir)[::-1])
    columns = ("card_num", "segment")
    assert collect_as_strings(
        queries.card_segments(spark, reversed_dir), *columns
    ) == collect_as_strings(segments_df, *columns)


def test_segment_features(spark, tmp_path):
    rows = [
        make_transaction("ann", None, "REJECT", -9),
        make_transaction("ann", None, "reject", 0),
        make_transaction("ann", None, amt=None),
    ]
    [card] = queries.card_segments(
        spark, write_tables(tmp_path, fact_transactions=rows)
    ).collect()
    assert card == (
        "ann",
        pytest.approx(np.log(3)),
        pytest.approx(np.log(10) / 2),
        0.5,
        0,
    )


def test_main_reason_identifies_each_anomaly_type(spark, tmp_path):
    baseline_rows = [
        make_transaction("ann", f"10:{minute:02d}", amt=90 + minute)
        for minute in range(40)
    ]
    other_card_rows = [
        make_transaction("bob", f"11:{minute:02d}", amt=900, terminal="B")
        for minute in range(40)
    ]
    pending_tables = make_transaction_lines(
        2,
        line("usual", amt="100"),
        line("amount", amt="90000"),
        line("hour", "2024-03-02 03:00:00", amt="100"),
        line("city", amt="100", terminal="B"),
    )
    terminals = [
        {"terminal_id": terminal_id, "terminal_city": terminal_id}
        for terminal_id in "AB"
    ]
    input_dir = write_tables(
        tmp_path,
        fact_transactions=baseline_rows + other_card_rows,
        dim_terminals=terminals,
        **pending_tables,
    )
    scores = {
        row.trans_id: row
        for row in queries.card_anomaly_scores(spark, input_dir).collect()
    }
    for reason in ("amount", "hour", "city"):
        assert (
            scores[reason].main_reason == reason
            and scores[reason].anomaly_score > scores["usual"].anomaly_score + 3
        )


def test_transactions_reassigned_to_another_card_score_as_anomalies(
    spark, sample_dir, tmp_path
):
    lines = [
        row
        for row in read_rows(sample_dir, "transaction_lines")
        if row["line"].count(";") == 6
    ]
    cards = sorted({row["line"].split(";")[3] for row in lines})
    for i, row in enumerate(lines[::10]):
        fields = row["line"].split(";")
        row["line"] = ";".join(
            ["stolen", *fields[1:3], cards[i % len(cards)], *fields[4:]]
        )
    existing_tables = {
        table: read_rows(sample_dir, table)
        for table in ("fact_transactions", "dim_terminals")
    }
    scores = queries.card_anomaly_scores(
        spark, write_tables(tmp_path, transaction_lines=lines, **existing_tables)
    )
    scores = scores.toArrow().to_pandas()
    assert area_under_roc(scores.trans_id == "stolen", scores.anomaly_score) > 0.75


@pytest.mark.parametrize(
    "days", [[], ["01"], ["25"], ["01", "25"]], ids=["empty", "past", "future", "both"]
)
def test_models_handle_empty_and_minimal_input(spark, tmp_path, days):
    rows = [
        make_transaction(card, None, amt=None, file_date=f"2024-03-{day}")
        for day in days
        for card in ("ann", None)
    ]
    input_dir = write_tables(
        tmp_path, fact_transactions=rows, **make_transaction_lines(28, line())
    )
    expected_counts = {
        queries.reject_risk_model: 2 * days.count("25"),
        queries.probing_risk_model: days.count("01"),
        queries.card_segments: 0,
        queries.card_anomaly_scores: 1,
    }
    results = run_concurrently(
        spark, *(partial(query, spark, input_dir) for query in expected_counts)
    )
    for result_df, expected_count in zip(
        results, expected_counts.values(), strict=True
    ):
        scores = [row[-1] for row in result_df.drop("main_reason").collect()]
        assert len(scores) == expected_count and np.isfinite(scores).all()
