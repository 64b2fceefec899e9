"""Tests that the physical plans have the properties the jobs need at scale."""

import re
from datetime import date

import pytest

from nightledger.analytics.activity import compute_card_velocity
from nightledger.analytics.estimates import amount_quantiles, frequent_rejects
from nightledger.fraud import documents, probing
from nightledger.fraud.holders import Holders
from nightledger.fraud.report import Screening
from nightledger.operators.merge import filter_new_keys
from nightledger.operators.sequences import SliceBoundaries
from nightledger.operators.skew import Sample
from nightledger.plans.marks import filter_changed_since
from nightledger.plans.opening import DEFAULT_RUN_TIME
from nightledger.schemas import CLIENTS
from nightledger.session import session_settings
from nightledger.sources.tables import ParquetTables
from tests.support import frame, plan_of


@pytest.fixture
def tables(spark, sample_dir):
    return ParquetTables(spark, sample_dir)


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", plan_of(df), re.MULTILINE)


def test_document_rules_push_down_success_filter_and_prune_columns(tables):
    plan = plan_of(
        documents.card_days(tables.read("fact_transactions")).select(
            "card_num", "first_ts"
        )
    )
    assert "EqualTo(oper_result,SUCCESS)" in plan and "partial_min" in plan
    assert (
        "ReadSchema: struct<trans_date:timestamp_ntz,card_num:string,oper_result:string>"
        in plan
    )


def test_probing_rule_lags_share_one_shuffle_and_one_sort(tables):
    operators = get_plan_operators(
        probing.find_probing_matches(tables.read("fact_transactions"))
    )
    assert [
        operators.count(name) for name in ("Scan", "Exchange", "Sort", "Window")
    ] == [1, 1, 1, 1]


def test_card_velocity_intervals_share_one_window_operator(tables):
    assert (
        get_plan_operators(
            compute_card_velocity(tables.read("fact_transactions"))
        ).count("Window")
        == 1
    )


def test_filter_new_keys_uses_anti_join_on_key_columns_only(tables):
    plan = plan_of(
        filter_new_keys(
            tables.read("source_clients"), tables.read("dim_clients"), CLIENTS
        )
    )
    assert "LeftAnti" in plan and "ReadSchema: struct<client_id:string>" in plan


def test_watermark_filter_is_pushed_down_to_scan(tables):
    assert "GreaterThan(update_dt" in plan_of(
        filter_changed_since(tables.read("source_clients"), DEFAULT_RUN_TIME)
    )


def test_report_respects_broadcast_threshold_and_avoids_python_udfs(spark, tables):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        plan = " ".join(
            get_plan_operators(
                Screening.of(tables, "blacklist_rows").report(DEFAULT_RUN_TIME.date())
            )
        )
    assert "SortMergeJoin" in plan and not re.search(
        "Broadcast|Cartesian|NestedLoop|Python|Arrow|Pandas", plan
    )


def test_slicing_hot_cards_does_not_shuffle(spark, lopsided_dir, as_if_large):
    transactions_df = ParquetTables(spark, lopsided_dir).read("fact_transactions")
    assert "Exchange" not in get_plan_operators(
        SliceBoundaries(transactions_df, "card_num", along=["trans_date"]).slice(
            transactions_df
        )
    )


@pytest.mark.parametrize("estimate", [amount_quantiles, frequent_rejects])
def test_sketches_are_merged_per_split_group_before_final_merge(tables, estimate):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*)\)", plan_of(estimate(tables.read("fact_transactions")))
    )
    assert ["splits" in keys for keys in shuffle_keys] == [True, False]


def test_report_samples_fact_table_once_for_cards_and_terminals(
    tables, as_if_large, monkeypatch
):
    sampled_dfs, original_init = [], Sample.__init__
    monkeypatch.setattr(
        Sample,
        "__init__",
        lambda self, df, *args: sampled_dfs.append(df)
        or original_init(self, df, *args),
    )
    Screening.of(tables, "blacklist_rows").report(DEFAULT_RUN_TIME.date())
    assert sum("terminal" in df.columns for df in sampled_dfs) == 1


def test_shared_account_does_not_cause_card_client_join_explosion(spark):
    base_df = spark.range(50_000).selectExpr(
        "string(id) as id", "'shared' as account_num"
    )
    expired_date = "date'2020-01-01'"
    client_exprs = (
        "id as client_id",
        "id as passport",
        f"if(id = '7', {expired_date}, null) as passport_valid_to",
    )
    holders = Holders(
        base_df.selectExpr("id as card_num", "account_num"),
        base_df.selectExpr(
            "account_num", f"{expired_date} as valid_to", "id as client_id"
        ),
        base_df.selectExpr(*client_exprs, "id as fio", "id as phone"),
    )
    transaction_exprs = (
        "id as card_num",
        "'SUCCESS' as oper_result",
        "timestamp_ntz'2024-03-01 10:00' as trans_date",
        "1 as amt",
    )
    card_days_df = documents.card_days(base_df.selectExpr(*transaction_exprs))
    blacklist_df = frame(spark, "blacklist_rows", [{"passport_num": "8"}])
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        assert (
            documents.build_expired_account_alerts(card_days_df, holders).count()
            == 50_000
        )
        assert (
            documents.build_invalid_passport_alerts(
                card_days_df, holders, blacklist_df
            ).count()
            == 2
        )
        exposure_df = documents.compute_exposure(
            base_df.selectExpr(*transaction_exprs), holders, blacklist_df
        )
        assert exposure_df.groupBy("cards", "amt_sum").count().collect() == [
            (50_000, 50_000, 50_002)
        ]
        expiring_df = documents.find_expiring_documents(
            base_df.selectExpr(*transaction_exprs), holders, date(2019, 12, 24)
        )
        assert expiring_df.groupBy("active_cards").count().collect() == [
            (50_000, 50_001)
        ]
