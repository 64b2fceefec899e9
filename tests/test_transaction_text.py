"""Tests for transaction line parsing and per-file line numbering. The malformed lines are synthetic."""

import pytest

from nightledger.errors import MissingInputError
from nightledger.operators.frames import create_small_df
from nightledger.plans.file_loads import replace_transactions
from nightledger.session import session_settings
from nightledger.sources.drop_folder import DropFolder
from nightledger.sources.transaction_text import parse_lines
from nightledger.storage.warehouse import Warehouse
from tests.files import HEADER, line
from tests.support import collect_as_strings

AMOUNT_CASES = {
    "131072,47": "131072.47",
    "-10,005": "-10.01",
    "0.994999999999999999999999999999999999999999": "0.99",
    "007": "7.00",
    "999999999999999,995": "1000000000000000.00",
}
LINES_BY_REJECT_REASON = {
    None: [
        line(card="😀" * 20),
        line(trans_id="", card=""),
        line(terminal="x" * 200),
        line(time="2024-02-29 23:59:59"),
    ],
    "field_count": [
        " ",
        line() + ";",
        line().replace(";", ",", 1),
        line(terminal='"a;b"'),
    ],
    "bad_time": [
        HEADER,
        *(
            line(time=time)
            for time in (
                "",
                "2023-02-29 10:00:00",
                "2024-03-01 24:00:00",
                "2024-03-01 10:00:60",
            )
        ),
        *(
            line(time=time)
            for time in (
                "2024-3-1 10:00:00",
                "2024-03-01T10:00:00",
                "2024-03-01 10:00:00 ",
            )
        ),
    ],
    "bad_amount": [
        line(amt=amt)
        for amt in ("", "1 000,00", "1,000.00", "+5", "5,", ",5", "1e3", "١٢", "1" * 16)
    ],
    "too_long": [
        line(card="1" * 21),
        line(card="1" * 20 + " "),
        line(trans_id="x" * 201),
    ],
}


def parse_test_lines(spark, lines):
    return parse_lines(create_small_df(spark, zip(lines), "line string"))


def load(spark, drop_dir):
    warehouse = Warehouse(spark)
    with warehouse.release() as release:
        replace_transactions(release, DropFolder(spark, drop_dir).waiting())
    return warehouse


def test_amounts_parse_exactly_and_round_half_away_from_zero(spark):
    parsed_df = parse_test_lines(
        spark, [line(trans_id=amt, amt=amt) for amt in AMOUNT_CASES]
    )
    assert dict(collect_as_strings(parsed_df, "trans_id", "amt")) == AMOUNT_CASES


def test_reject_reason_is_first_failed_validation(spark):
    expected = {
        text: reason
        for reason, lines in LINES_BY_REJECT_REASON.items()
        for text in lines
    }
    assert (
        dict(collect_as_strings(parse_test_lines(spark, expected), "line", "reason"))
        == expected
    )


def test_parsing_preserves_text_and_timestamps(spark):
    parsed_df = parse_test_lines(
        spark,
        [
            line(
                trans_id="007",
                time="2024-03-31 02:30:00",
                card=" a ",
                result="",
                terminal="null",
            )
        ],
    )
    columns = ("trans_id", "trans_date", "card_num", "oper_result", "terminal")
    assert collect_as_strings(parsed_df, *columns) == [
        ("007", "2024-03-31 02:30:00", " a ", None, "null")
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [
        "" if n % 11 == 0 else f"bad {n}" if n % 7 == 0 else line(trans_id=str(n))
        for n in range(1, 400)
    ]
    (tmp_path / "transactions_01032024.txt").write_text("\r\n".join(lines))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        warehouse = load(spark, tmp_path)
    quarantined_rows = (
        warehouse.read("quarantined_lines").select("line_no", "line").collect()
    )
    assert sorted(quarantined_rows) == [
        (n, f"bad {n}") for n in range(7, 400, 7) if n % 11
    ]
    loaded_ids = sorted(
        int(row.trans_id) for row in warehouse.read("fact_transactions").collect()
    )
    assert loaded_ids == [n for n in range(2, 400) if n % 7 and n % 11]


def test_selects_files_by_prefix_regardless_of_special_characters(spark, tmp_path):
    expected_names = [
        "transactions",
        "transactions 100%+[a]{b}*.txt",
        "transactions_01032024 (1).txt",
        "transactions_ё#?.txt",
    ]
    for name in (*expected_names, "Transactions_1.txt", "old_transactions_1.txt"):
        (tmp_path / name).write_text(
            f"\N{BYTE ORDER MARK}{HEADER}\n{line()}\n", encoding="utf-8"
        )
    (tmp_path / "transactions_empty.txt").touch()
    assert collect_as_strings(
        load(spark, tmp_path).read("fact_transactions"), "file_name"
    ) == list(zip(expected_names))


def test_raises_when_no_files_match(spark, tmp_path):
    with pytest.raises(MissingInputError, match=r"'transactions\*'"):
        load(spark, tmp_path)
