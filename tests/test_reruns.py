"""Tests for loads into a warehouse already populated by earlier runs."""

import pytest

from nightledger.analytics.queries import approx_active_cards
from nightledger.errors import ChangedFileError
from nightledger.fraud import queries as fraud
from nightledger.plans import queries
from nightledger.plans.opening import DEFAULT_RUN_TIME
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
def run(spark, tmp_path_factory, warehouse):
    """Return a function that runs a query on new input tables, reusing the same warehouse across calls."""

    def run_query(query, tables, **options):
        return query(
            spark,
            write_tables(tmp_path_factory.mktemp("data"), **tables),
            warehouse.uri,
            **options,
        )

    return run_query


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.daily_run_with_history, "fact_transactions"),
        (queries.append_transactions_by_day, "fact_transactions"),
        (queries.merge_transactions, "fact_transactions"),
        (queries.quarantine_malformed_lines, "quarantined_lines"),
        (queries.upsert_clients, "dim_clients"),
        (queries.sync_accounts, "dim_accounts"),
        (queries.delete_missing_terminals, "dim_terminals"),
        (queries.terminal_versions, "terminal_versions"),
        (queries.merge_blacklist, "blacklisted_passports"),
        (queries.advance_high_water_marks, "load_marks"),
        (fraud.fraud_report_backfill, "rep_fraud"),
    ],
)
def test_rerun_is_idempotent(spark, data_root, warehouse, query, table):
    states = []
    for _ in range(2):
        query(spark, str(data_root / "sf0.001"), warehouse.uri)
        states.append(collect_as_strings(warehouse.read(table)))
    assert states[0] and states[0] == states[1]


def test_rule_overwrites_only_its_own_alerts_for_the_report_date(run, warehouse):
    tables = make_cardholder_rows(
        "ann", valid_to="2020-01-01", passport_valid_to="2020-01-01"
    )
    tables_with_transaction = tables | {
        "fact_transactions": [make_transaction("ann", "10:00:00")]
    }
    run(
        fraud.fraud_report,
        tables_with_transaction,
        run_time=DEFAULT_RUN_TIME.replace(day=3),
    )
    run(fraud.fraud_report, tables_with_transaction)
    assert run(fraud.fraud_expired_account, tables).isEmpty()
    stored_alerts = collect_as_strings(
        warehouse.read("rep_fraud"), "report_dt", "event_type"
    )
    assert stored_alerts == [
        ("2024-04-03", "1"),
        ("2024-04-03", "2"),
        ("2024-04-04", "1"),
    ]


def test_reloading_source_inserts_only_rows_with_null_keys(run):
    tables = merge_tables(
        make_cardholder_rows("ann", "source"),
        make_cardholder_rows("nobody", "source", client_id=None),
    )
    run(queries.load_clients, tables)
    clients_df = run(queries.load_clients, tables)
    assert collect_as_strings(clients_df, "client_id", "is_new") == [
        ("ann", "False"),
        (None, "False"),
        (None, "True"),
    ]


def test_append_does_not_rewrite_existing_files(run, warehouse):
    history = {
        "fact_transactions": [
            make_transaction("ann", "10:00:00"),
            make_transaction("ann", None),
        ]
    }
    run(queries.append_transactions_by_day, history)
    existing_files = set(warehouse.read("fact_transactions").inputFiles())
    totals_df = run(
        queries.append_transactions_by_day, make_transaction_lines(9, line())
    )
    assert existing_files < set(warehouse.read("fact_transactions").inputFiles())
    assert collect_as_strings(totals_df, "business_date", "old_rows", "added_rows") == [
        ("2024-03-01", "1", "1"),
        (None, "1", "0"),
    ]


def test_incremental_merge_rewrites_only_affected_partitions(run, warehouse):
    history = [
        make_transaction("ann", f"2024-03-0{day} 10:00:00", trans_id=trans_id)
        for day, trans_id in [(1, "a"), (1, "a"), (2, "b")]
    ]
    run(queries.merge_transactions, {"fact_transactions": history})
    unaffected_files = (
        warehouse.snapshot().read("fact_transactions", ["2024-03-02"]).inputFiles()
    )
    fact_df = run(
        queries.merge_transactions,
        make_transaction_lines(9, line("a", amt="5"), line(""), line("")),
    )
    assert collect_as_strings(fact_df, "trans_id", "amt", "file_date", "copies") == [
        ("a", "5.00", "2024-03-09", "3"),
        ("b", "100.00", "2024-03-02", "1"),
        *[(None, "10.00", "2024-03-09", "1")] * 2,
    ]
    assert set(unaffected_files) < set(fact_df.inputFiles())


def test_incremental_extract_resumes_from_previous_watermark(run):
    initial_tables = make_cardholder_rows(
        "ann", "source", create_dt="2024-03-01 10:00:00.5"
    )
    updated_tables = merge_tables(
        initial_tables,
        make_cardholder_rows(
            "bob", "source", create_dt="2020-01-01", update_dt="2024-03-01 10:00:00.6"
        ),
    )
    run(queries.incremental_source_extract, initial_tables)
    extracted_df = run(queries.incremental_source_extract, updated_tables).where(
        "dimension = 'dim_clients'"
    )
    assert collect_as_strings(extracted_df, "key_value", "old_mark") == [
        ("bob", "2024-03-01 10:00:00.500000")
    ]


def test_watermark_is_unchanged_when_no_rows_are_staged(run):
    run(
        queries.advance_high_water_marks,
        make_cardholder_rows("ann", "source", create_dt="2024-03-01 10:00:00.5"),
    )
    watermarks = dict(
        collect_as_strings(
            run(queries.advance_high_water_marks, {}), "table_name", "max_update_dt"
        )
    )
    assert (watermarks["dim_clients"], watermarks["dim_cards"]) == (
        "2024-03-01 10:00:01",
        "1900-01-01 00:00:00",
    )


def test_late_arriving_snapshot_splits_existing_version(run):
    def make_snapshots(**city_by_day):
        rows = [
            {"file_date": f"2024-03-0{day[1]}", "terminal_city": city}
            for day, city in city_by_day.items()
        ]
        return {"terminal_rows": [row | {"terminal_id": "T"} for row in rows]}

    assert (
        run(queries.terminal_versions, make_snapshots(d1="Alton", d3="Alton")).count()
        == 1
    )
    versions_df = run(queries.terminal_versions, make_snapshots(d2="Bexley"))
    assert collect_as_strings(versions_df, "version_no", "terminal_city") == [
        ("1", "Alton"),
        ("2", "Bexley"),
        ("3", "Alton"),
    ]


def test_blacklists_merge_in_any_order(run):
    for day, passports in [(3, ["ann"]), (1, ["ann", "bob"]), (3, ["ann"])]:
        rows = [
            {"file_date": f"2024-03-0{day}", "passport_num": passport}
            for passport in passports
        ]
        merged_df = run(queries.merge_blacklist, {"blacklist_rows": rows})
    assert collect_as_strings(
        merged_df, "passport_num", "days_listed", "still_listed"
    ) == [("ann", "2", "True"), ("bob", "1", "False")]


def test_card_sketches_update_incrementally_without_earlier_transactions(run):
    run(
        approx_active_cards,
        {
            "fact_transactions": [
                make_transaction(card, "10:00:00") for card in ("ann", "bob")
            ]
        },
    )
    second_day_rows = [
        make_transaction(card, "2024-03-02 10:00:00") for card in ("bob", "")
    ]
    overall_df = run(approx_active_cards, {"fact_transactions": second_day_rows}).where(
        "level = 'all'"
    )
    assert collect_as_strings(overall_df, "transactions", "approx_cards") == [
        ("4", "3")
    ]


@pytest.mark.parametrize(
    "append", [queries.append_transactions_by_day, queries.daily_run_with_history]
)
def test_append_to_merged_fact_table_fails_before_publishing(run, warehouse, append):
    run(queries.merge_transactions, make_transaction_lines(1, line("a")))
    with pytest.raises(ValueError, match="fact_transactions"):
        run(append, make_transaction_lines(2, line("b")))
    assert collect_as_strings(
        warehouse.read("fact_transactions"), "trans_id", "copies"
    ) == [("a", "1")]


def test_loaded_file_with_new_lines_raises_changed_file_error(run):
    run(queries.append_transactions_by_day, make_transaction_lines(1, line("a")))
    with pytest.raises(ChangedFileError, match="transactions_01032024.txt"):
        run(
            queries.append_transactions_by_day,
            make_transaction_lines(1, line("a"), line("b")),
        )
