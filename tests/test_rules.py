"""Boundary cases for the four fraud rules. Each case has its own client, whose phone is set to the case name."""

from collections import defaultdict

import pytest

from nightledger.fraud import queries
from tests.support import (
    merge_tables,
    make_cardholder_rows,
    make_transaction,
    collect_as_strings,
    write_tables,
)

CITIES = [
    ("A", "Alton"),
    ("A2", "Alton"),
    ("B", "Bexley"),
    ("b", "bexley"),
    ("web", None),
]
CITIES += [("both", "Alton"), ("both", "Bexley")]


def case(name, expected, *transactions, listed_since=False, also=None, **overrides):
    tables = make_cardholder_rows(name, **overrides) | {
        "fact_transactions": [make_transaction(name, *row) for row in transactions]
    }
    if listed_since is not False:
        tables["blacklist_rows"] = [
            {"passport_num": name, "entry_dt": listed_since, "file_date": "2024-03-28"}
        ]
    return name, expected, merge_tables(tables, also or {})


def make_attempts(result_codes, amounts, last_time="10:20:00"):
    times = [f"10:0{minute}:00" for minute in range(len(amounts) - 1)] + [last_time]
    results_by_code = {"S": "SUCCESS", "R": "REJECT", "T": "TIMEOUT"}
    return [
        (time, results_by_code[code], amt)
        for time, code, amt in zip(times, result_codes, amounts, strict=True)
    ]


def make_second_card_rows(name, *transactions):
    rows = [make_transaction(f"{name} 2", *row) for row in transactions]
    return {
        "dim_cards": [{"card_num": f"{name} 2", "account_num": name}],
        "fact_transactions": rows,
    }


def at(time, terminal, result="SUCCESS"):
    return time, result, 100, terminal


FIRST, SECOND = "2024-03-01", "2024-03-02"
AMOUNT_PROBING_ATTEMPTS = make_attempts("SRRR", [100, 90, 80, 70])

CASES = [
    case(
        "midnight of expiry", [], ["00:00:00"], passport_valid_to=FIRST, valid_to=FIRST
    ),
    case(
        "a second later",
        [("1", FIRST), ("2", FIRST)],
        ["00:00:01"],
        passport_valid_to=FIRST,
        valid_to=FIRST,
    ),
    case(
        "first after expiry",
        [("2", SECOND)],
        ["00:00:00"],
        [f"{SECOND} 00:00:00"],
        valid_to=FIRST,
    ),
    case("no expiry", [], ["10:00:00"]),
    case("after the year 2900", [("1", "2900-01-02")], ["2900-01-02 10:00:00"]),
    case("listed later", [("1", FIRST)], ["10:00:00"], listed_since=SECOND),
    case("listed that day", [("1", FIRST)], ["00:00:00"], listed_since=FIRST),
    case("listed without date", [("1", FIRST)], ["10:00:00"], listed_since=None),
    case("listed without time", [("1", None)], [None], listed_since=FIRST),
    case(
        "no success",
        [],
        ["10:00:00", "REJECT"],
        ["11:00:00", "success"],
        listed_since=FIRST,
        valid_to=FIRST,
    ),
    case(
        "no patronymic", [("2", FIRST)], ["10:00:00"], valid_to=FIRST, patronymic=None
    ),
    case(
        "one person",
        [("2", FIRST)],
        [f"{SECOND} 10:00"],
        valid_to=FIRST,
        also=make_second_card_rows("one person", ["09:00"]),
    ),
    case(
        "gap of 59:59",
        [("3", SECOND)],
        at("23:30:00", "A"),
        at(f"{SECOND} 00:29:59", "B"),
    ),
    case("gap of an hour", [], at("10:00:00", "A"), at("11:00:00", "B")),
    case(
        "gap of 24:30",
        [("3", SECOND)],
        at("10:00:00", "A"),
        at(f"{SECOND} 10:30:00", "B"),
    ),
    case(
        "clocks go forward",
        [],
        at("2024-03-31 01:45:00", "A"),
        at("2024-03-31 03:15:00", "B"),
    ),
    case("same city", [], at("10:00:00", "A"), at("10:10:00", "A2")),
    case(
        "city in other case", [("3", FIRST)], at("10:00:00", "B"), at("10:10:00", "b")
    ),
    case(
        "rejected elsewhere",
        [],
        at("10:00:00", "A"),
        at("10:10:00", "B", "REJECT"),
        at("10:20:00", "A"),
    ),
    case(
        "unknown in between",
        [("3", FIRST)],
        at("10:00:00", "A"),
        at("10:10:00", "?"),
        at("10:20:00", "B"),
    ),
    case(
        "no city in between",
        [],
        at("10:00:00", "A"),
        at("10:10:00", "web"),
        at("10:20:00", "B"),
    ),
    case("terminal in two cities", [("3", FIRST)], at("10:00:00", "both")),
    case(
        "two jumps",
        [("3", FIRST)],
        at("23:40:00", "A"),
        at("23:50:00", "B"),
        at(f"{SECOND} 00:10:00", "A"),
    ),
    case(
        "two cards",
        [("3", FIRST)] * 2,
        at("10:00:00", "both"),
        also=make_second_card_rows("two cards", at("11:00", "both")),
    ),
    case("probe of 20:00", [("4", FIRST)], *AMOUNT_PROBING_ATTEMPTS),
    case("probe of 20:01", [], *make_attempts("SRRR", [100, 90, 80, 70], "10:20:01")),
    case("success comes last", [], *make_attempts("RRRS", [100, 90, 80, 70])),
    case("equal amounts", [], *make_attempts("SRRR", [100, 90, 90, 70])),
    case("missing amount", [], *make_attempts("SRRR", [100, None, 80, 70])),
    case("timeout in between", [], *make_attempts("SRTRR", [100, 90, 85, 80, 70])),
    case(
        "fourth reject", [("4", FIRST)], *make_attempts("SRRRR", [100, 90, 80, 70, 60])
    ),
    case("reject sent twice", [], *AMOUNT_PROBING_ATTEMPTS, AMOUNT_PROBING_ATTEMPTS[1]),
    case(
        "two probes",
        [("4", FIRST)] * 2,
        *make_attempts("SRRRSRRR", [100, 90, 80, 70] * 2),
    ),
    case(
        "stored twice",
        [("4", FIRST)] * 8,
        *AMOUNT_PROBING_ATTEMPTS,
        also=make_cardholder_rows("stored twice"),
    ),
    case(
        "no client",
        [],
        *AMOUNT_PROBING_ATTEMPTS,
        valid_to=FIRST,
        client_id="somebody else",
    ),
]


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory):
    terminals = {
        "dim_terminals": [
            {"terminal_id": terminal_id, "terminal_city": city}
            for terminal_id, city in CITIES
        ]
    }
    return write_tables(
        tmp_path_factory.mktemp("cases"),
        **merge_tables(terminals, *(tables for *_, tables in CASES)),
    )


@pytest.fixture(scope="module")
def report(spark, cases_dir):
    return queries.fraud_report(spark, cases_dir)


@pytest.fixture(scope="module")
def findings(report):
    findings_by_case = defaultdict(list)
    for name, event_type, event_dt in collect_as_strings(
        report, "phone", "event_type", "event_dt"
    ):
        findings_by_case[name].append((event_type, event_dt))
    return findings_by_case


@pytest.mark.parametrize(
    ("name", "expected"),
    [pytest.param(name, expected, id=name) for name, expected, _ in CASES],
)
def test_rules_produce_expected_findings(findings, name, expected):
    assert findings[name] == expected


def test_full_name_is_null_when_patronymic_is_missing(report):
    clients_df = report.where("phone in ('no patronymic', 'one person')")
    assert collect_as_strings(clients_df, "fio", "report_dt") == [
        ("one person F P", "2024-04-04"),
        (None, "2024-04-04"),
    ]


def test_two_cities_elapsed_excludes_gap_longer_than_a_day(spark, cases_dir):
    city_changes_df = queries.fraud_two_cities_elapsed(spark, cases_dir).where(
        "startswith(phone, 'gap')"
    )
    assert collect_as_strings(
        city_changes_df, "phone", "from_city", "to_city", "gap_seconds"
    ) == [("gap of 59:59", "Alton", "Bexley", "3599")]


def test_detects_probing_followed_by_success(spark, cases_dir):
    matches_df = queries.fraud_probing_then_success(spark, cases_dir)
    assert collect_as_strings(matches_df, "phone", "first_amt", "amt") == [
        ("success comes last", "100.00", "70.00")
    ]


def test_as_of_listing_applies_blacklist_from_entry_date(spark, cases_dir):
    blacklisted_df = queries.fraud_passport_as_of_listing(spark, cases_dir).where(
        "first_listed_ts is not null"
    )
    assert collect_as_strings(blacklisted_df, "phone") == [("listed that day",)]
