"""Small test cases with hand-computed expected results. All transactions and files are synthetic."""

import math

import pytest

from nightledger.analytics import queries as analytics
from nightledger.fraud import queries as fraud
from nightledger.plans import queries as plans
from nightledger.quality import queries as quality
from tests.files import line
from tests.support import (
    merge_tables,
    make_cardholder_rows,
    make_transaction_lines,
    make_transaction,
    collect_as_strings,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def test_skimming_terminal_ranks_first_and_busy_terminal_is_not_reported(run):
    def make_probing_run(card):
        return [
            make_transaction(
                card, f"12:0{n}:00", "REJECT" if n else "SUCCESS", 90 - n, None
            )
            for n in range(4)
        ]

    cards = [f"card {n}" for n in range(300)]
    cards_by_terminal = {
        "busy": cards,
        "skimmed": cards[:10],
        "unlucky": cards[10:12],
        "quiet": cards[100:188],
    }
    cards_by_terminal |= {f"kiosk {n}": cards[200 + n : 201 + n] for n in range(100)}
    pre_probe_rows = [
        make_transaction(card, "10:00:00", terminal=name)
        for name, terminal_cards in cards_by_terminal.items()
        for card in terminal_cards
    ]
    post_probe_rows = [
        make_transaction(card, "13:00:00", terminal="too late") for card in cards[:20]
    ]
    probe_rows = [row for card in cards[:14] for row in make_probing_run(card)]
    result_df = run(
        fraud.common_points_of_compromise,
        fact_transactions=pre_probe_rows + post_probe_rows + probe_rows,
    )
    # 26 of the 520 (card, terminal) pairs precede a probe, giving a baseline rate of 1 in 20.
    assert result_df.orderBy("terminal_rank").collect() == [
        (
            "skimmed",
            10,
            10,
            pytest.approx(0.5),
            pytest.approx(math.exp(9.5) / 20**10),
            True,
            1,
        ),
        (
            "unlucky",
            2,
            2,
            pytest.approx(0.1),
            pytest.approx(math.exp(1.9) / 20**2),
            False,
            2,
        ),
    ]


def test_reports_refunds_exceeding_purchases_per_card_and_terminal(run):
    purchases = [
        ("ann", "A", 30, "SUCCESS"),
        ("bob", "A", 80, "SUCCESS"),
        ("cy", "B", 99, "SUCCESS"),
    ]
    purchases += [("cy", "A", 9, "REJECT")]
    refunds = [("ann", -25), ("ann", -25), ("bob", -80), ("cy", -5)]
    rows = [
        make_transaction(card, None, result, amt, terminal, oper_type="PURCHASE")
        for card, terminal, amt, result in purchases
    ]
    rows += [
        make_transaction(card, None, amt=amt, oper_type="REFUND")
        for card, amt in refunds
    ]
    assert collect_as_strings(
        run(fraud.refunds_without_purchase, fact_transactions=rows)
    ) == [("A", "2", "3", "25.00")]


def test_corrections_compare_first_and_latest_versions(run):
    ids = ("same", "fixed", "undone")
    fact_rows = [
        make_transaction("ann", "10:00:00", amt=10, trans_id=id, oper_type="PURCHASE")
        for id in ids
    ]
    tables = merge_tables(
        make_transaction_lines(2, line("same"), line("undone", amt="11"), line("new")),
        make_transaction_lines(
            3, line("fixed", amt="12,5", terminal="B"), line("undone")
        ),
        {"fact_transactions": fact_rows},
    )
    actual = collect_as_strings(run(quality.transaction_corrections, **tables))
    assert actual == [
        ("fixed", "2024-03-01", "2024-03-03", "amt,terminal", "10.00", "12.50")
    ]


def test_lines_count_as_duplicates_after_first_occurrence(run):
    tables = merge_tables(
        make_transaction_lines(1, "a", "b", "a", ""),
        make_transaction_lines(2, "a", "b"),
        make_transaction_lines(3, "b", "c"),
    )
    actual = collect_as_strings(
        run(quality.resent_line_audit, **tables),
        "file_date",
        "data_lines",
        "repeated_lines",
    )
    assert actual == [
        ("2024-03-01", "3", "1"),
        ("2024-03-02", "2", "2"),
        ("2024-03-03", "2", "1"),
    ]


def test_blacklist_version_closes_when_entry_changes_or_is_removed(run):
    entry_dt_by_day = {
        1: "2024-01-01",
        2: "2024-01-01",
        4: "2024-02-02",
        6: "2024-02-02",
    }
    rows = [
        {"passport_num": "ann", "entry_dt": entry_dt, "file_date": f"2024-03-0{day}"}
        for day, entry_dt in entry_dt_by_day.items()
    ]
    result_df = run(
        plans.blacklist_versions, blacklist_rows=[*rows, {"file_date": "2024-03-05"}]
    )
    assert collect_as_strings(result_df.drop("passport_num")) == [
        ("1", "2024-01-01", "2024-03-01", "2024-03-04", "changed"),
        ("2", "2024-02-02", "2024-03-04", "2024-03-05", "removed"),
        ("3", "2024-02-02", "2024-03-06", None, None),
    ]


def test_probing_run_ends_when_amount_stops_decreasing(run):
    amounts = [100, 90, 80, 70, 60, 60, 50, 40, 30, 20, 10]
    result_codes = "SRRRRRRRSRR"
    result_by_code = {"S": "SUCCESS", "R": "REJECT"}
    rows = [
        make_transaction("ann", f"10:{n:02d}:00", result_by_code[result_codes[n]], amt)
        for n, amt in enumerate(amounts)
    ]
    assert collect_as_strings(
        run(fraud.probing_runs, fact_transactions=rows).drop("card_num")
    ) == [
        (
            "1",
            "4",
            "2024-03-01 10:01:00",
            "2024-03-01 10:04:00",
            "90.00",
            "60.00",
            "SUCCESS",
            "REJECT",
        ),
        (
            "2",
            "3",
            "2024-03-01 10:05:00",
            "2024-03-01 10:07:00",
            "60.00",
            "40.00",
            "REJECT",
            "SUCCESS",
        ),
    ]


def test_velocity_windows_span_midnight(run):
    rows = [
        make_transaction("ann", "23:30:00", amt=5),
        make_transaction("ann", "23:55:00", "REJECT", 7),
        *(make_transaction("ann", "2024-03-02 00:10:00", amt=amt) for amt in (10, 20)),
        make_transaction("ann", "2024-03-02 00:40:00", amt=1),
    ]
    assert collect_as_strings(
        run(analytics.card_velocity, fact_transactions=rows).drop("card_num")
    ) == [
        ("2024-03-01 23:30:00", "1", "0", "1", "5.00"),
        ("2024-03-01 23:55:00", "1", "1", "2", "5.00"),
        ("2024-03-02 00:10:00", "3", "1", "4", "35.00"),
        ("2024-03-02 00:40:00", "1", "0", "4", "31.00"),
    ]


def test_terminal_city_is_resolved_as_of_transaction_date(run):
    locations = [(1, "A", "Alton"), (1, "B", "Alton"), (2, "B", "Bexley")]
    terminals = [
        {"file_date": f"2024-03-0{day}", "terminal_id": id, "terminal_city": city}
        for day, id, city in locations
    ]
    transactions = [
        ("01 10:00", "A"),
        ("01 10:10", "B"),
        ("03 15:00", "A"),
        ("03 15:10", "B"),
    ]
    lines = make_transaction_lines(
        3, *(line(time, f"2024-03-{time}:00", terminal=id) for time, id in transactions)
    )
    result_df = run(
        fraud.fraud_two_cities_as_of_terminal, terminal_rows=terminals, **lines
    )
    assert collect_as_strings(
        result_df, "trans_id", "from_city", "to_city", "gap_seconds"
    ) == [("03 15:10", "Alton", "Bexley", "600")]


def test_risk_propagates_only_through_shared_terminals(run):
    transactions = [
        make_transaction(card, None, terminal=terminal)
        for card, terminal in [("ann", "A"), ("bob", "A"), ("cy", "B")]
    ]
    tables = make_cardholder_rows("ann") | {
        "fact_transactions": transactions,
        "blacklist_rows": [{"passport_num": "ann"}],
    }
    ann, bob, terminal_a = 1, 0, 0
    for _ in range(20):
        ann, bob, terminal_a = (
            0.15 + 0.85 * terminal_a / 2,
            0.85 * terminal_a / 2,
            0.85 * (ann + bob),
        )
    scores = dict(
        run(analytics.terminal_risk_propagation, **tables)
        .select("node_id", "score")
        .collect()
    )
    assert scores == pytest.approx(
        {"ann": ann, "bob": bob, "A": terminal_a, "cy": 0, "B": 0}
    )


def test_dimension_refresh_handles_rejects_inserts_deletes_and_watermarks(
    spark, tmp_path, warehouse
):
    staged_rows = [
        {
            "client_id": "kept",
            "last_name": "x" * 21,
            "create_dt": "2024-03-09 00:00:00",
        },
        *[
            {
                "client_id": "new",
                "last_name": "N" + " " * 30,
                "create_dt": "2024-03-01 10:00:00.5",
            }
        ]
        * 2,
    ]
    existing_rows = [{"client_id": id} for id in ("kept", "gone", None)]
    data_dir = write_tables(
        tmp_path,
        source_clients=staged_rows,
        dim_clients=existing_rows,
        dim_cards=[{"card_num": "unstaged"}],
    )
    assert collect_as_strings(
        plans.nightly_dimension_refresh(spark, data_dir, warehouse.uri)
    ) == [
        ("dim_cards", "unstaged", "0", "0", "0", "1", "1900-01-01 00:00:00"),
        ("dim_clients", "gone", "0", "0", "1", "0", "2024-03-01 10:00:01"),
        ("dim_clients", "kept", "1", "0", "0", "1", "2024-03-01 10:00:01"),
        ("dim_clients", "new", "0", "2", "0", "2", "2024-03-01 10:00:01"),
        ("dim_clients", None, "0", "0", "0", "1", "2024-03-01 10:00:01"),
    ]
    assert collect_as_strings(
        warehouse.read("refused_clients"), "client_id", "overlong_column"
    ) == [("kept", "last_name")]
    assert warehouse.read("dim_clients").where(
        "client_id = 'new'"
    ).first().last_name == "N".ljust(20)
