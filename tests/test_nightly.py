"""Tests for the jobs that ingest from a drop folder. The malformed lines and files are synthetic."""

from datetime import date

import pytest

from nightledger.errors import (
    ChangedFileError,
    MalformedLinesError,
    MissingInputError,
    ValueTooLongError,
    SkippedFileError,
    UnreadableWorkbookError,
)
from nightledger.plans.file_loads import load_waiting_days, replace_transactions
from nightledger.plans.history import run_on_files
from nightledger.plans.nightly import (
    load_complete_days,
    run_night,
    run_nights,
    get_run_time,
)
from nightledger.plans.workbook_snapshots import publish_snapshots
from nightledger.quality.archive import compute_checksums, reconcile_files
from nightledger.sources import drop_folder
from tests.files import (
    truncate_file,
    write_delivery,
    line,
    list_file_names,
    sheet_xml,
    build_workbook,
)
from tests.support import collect_as_strings

FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)
CITIES = {"A": "Alton", "B": "Bexley"}


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


def read_fraud_report(warehouse):
    return collect_as_strings(
        warehouse.read("rep_fraud"), "report_dt", "event_type", "passport"
    )


def test_nightly_run_reloads_reports_and_archives(drop, drop_dir, warehouse, source):
    write_delivery(
        drop_dir, 1, [line(card="ann"), "bad", line(card="bob")], ["ann"], CITIES
    )
    write_delivery(
        drop_dir,
        1,
        [line("2", "2024-03-01 10:30:00", card="bob", terminal="B")],
        office=2,
    )
    write_delivery(drop_dir, 2, [line()])
    (drop_dir / "notes.txt").touch()
    report_df = run_night(drop, warehouse, FIRST, source)
    assert read_fraud_report(warehouse) == [
        ("2024-03-02", "1", "ann"),
        ("2024-03-02", "3", "bob"),
    ]
    assert collect_as_strings(report_df) == collect_as_strings(
        warehouse.read("rep_fraud")
    )
    assert collect_as_strings(
        warehouse.read("quarantined_lines"), "line_no", "line"
    ) == [("3", "bad")]
    assert collect_as_strings(
        warehouse.read("dim_cards").where("card_num = 'ann'"), "create_dt"
    ) == [("2024-03-02 00:00:00",)]
    assert warehouse.snapshot().number == 1
    assert list_file_names(drop_dir) == ["notes.txt", "transactions_02032024_1.txt"]
    assert [
        name.rpartition(".")[2]
        for name in list_file_names(drop_dir / "archive/2024-03-01")
    ] == ["backup"] * 4
    assert ("dim_terminals", f"{FIRST} 00:00:00") in collect_as_strings(
        warehouse.read("load_marks"), "table_name", "max_update_dt"
    )


def test_rerun_overwrites_only_its_own_day(drop, drop_dir, warehouse, source):
    write_delivery(drop_dir, 1, [line(card="ann"), "bad"], ["ann"], CITIES)
    write_delivery(
        drop_dir / "2024-03-02", 9, [line(card="bob"), "worse"], ["bob"], CITIES
    )
    assert [outcome.day for outcome in run_nights(drop, warehouse, source)] == [
        FIRST,
        SECOND,
    ]
    assert read_fraud_report(warehouse) == [
        ("2024-03-02", "1", "ann"),
        ("2024-03-03", "1", "bob"),
    ]
    assert collect_as_strings(
        warehouse.read("fact_transactions"), "card_num", "file_date"
    ) == [("bob", "2024-03-02")]

    write_delivery(drop_dir, 1, passports=["somebody else"])
    assert run_night(drop, warehouse, FIRST, source).isEmpty()
    assert read_fraud_report(warehouse) == [("2024-03-03", "1", "bob")]
    assert collect_as_strings(warehouse.read("quarantined_lines"), "line") == [
        ("bad",),
        ("worse",),
    ]
    assert collect_as_strings(warehouse.read("fact_transactions"), "file_name") == [
        ("transactions_01032024_1.txt",)
    ]
    assert "passport_blacklist_01032024_1.xlsx.backup.1" in list_file_names(
        drop_dir / "archive/2024-03-01"
    )


def test_undated_file_stays_assigned_to_its_archive_date(drop, drop_dir):
    write_delivery(drop_dir, 1, [line()])
    (drop_dir / "transactions.txt").write_text(line())
    drop.archive(drop.deliveries_of([FIRST])[FIRST])
    deliveries = drop.deliveries_of([FIRST, SECOND])
    assert [file.name for file in deliveries[FIRST]] == [
        "transactions.txt",
        "transactions_01032024_1.txt",
    ]
    assert not deliveries[SECOND]


def test_invalid_delivery_raises_descriptive_error_without_side_effects(
    drop, drop_dir, warehouse, source
):
    write_delivery(drop_dir, 1, [line(), line(amt="ten")], cities=CITIES)
    with pytest.raises(MissingInputError, match="passport_blacklist.*2024-03-01"):
        run_night(drop, warehouse, FIRST, source)
    write_delivery(drop_dir, 1, passports=[])
    with pytest.raises(
        MalformedLinesError, match="line 3 of transactions_01032024_1.txt: bad_amount"
    ):
        run_night(drop, warehouse, FIRST, source, strict=True)
    write_delivery(drop_dir, 1, [line()])
    (drop_dir / "terminals_01032024_2.xlsx").touch()
    with pytest.raises(UnreadableWorkbookError, match="terminals_01032024_2.xlsx"):
        run_night(drop, warehouse, FIRST, source, strict=True)
    assert warehouse.snapshot().tables() == [] and len(list_file_names(drop_dir)) == 4


def test_readers_see_latest_valid_day(drop, drop_dir, warehouse):
    write_delivery(drop_dir, 1, None, ["ann"], CITIES)
    (drop_dir / "Transactions_01032024.txt").write_text(f"a stray file\n{line()}")
    write_delivery(drop_dir, 2, [line()] * 3, ["ann"], CITIES)
    write_delivery(drop_dir, 3, [line(), "bad"], ["ann", "bob"], CITIES)
    write_delivery(drop_dir, 4, ["bad", "worse"], ["ann"])
    assert collect_as_strings(load_complete_days(drop, warehouse)) == [
        ("2024-03-01", "missing_input", "0", None, "0", "0", "0"),
        ("2024-03-02", "published", "0", "2024-03-02", "3", "1", "2"),
        ("2024-03-03", "refused", "1", "2024-03-02", "3", "1", "2"),
        ("2024-03-04", "missing_input", "2", "2024-03-02", "3", "1", "2"),
    ]
    assert [
        "02032024" in name
        for name in map(str, (drop_dir / "archive").rglob("*.backup"))
    ] == [True] * 3


@pytest.mark.parametrize(
    ("fatal_stage", "rows_visible"), [("written", 2), ("published", 3)]
)
def test_restart_loads_each_file_exactly_once(
    drop, drop_dir, warehouse, fatal_stage, rows_visible
):
    def crash_on_second_day(day, stage):
        if (day, stage) == (SECOND, fatal_stage):
            raise SimulatedCrash

    write_delivery(drop_dir, 1, [line(), line()])
    write_delivery(drop_dir, 2, [line(), "bad"])
    write_delivery(drop_dir, 3, [])
    with pytest.raises(SimulatedCrash):
        load_waiting_days(drop, warehouse, crash_on_second_day)
    assert (
        warehouse.read("fact_transactions").count() == rows_visible
        and len(list_file_names(drop_dir)) == 2
    )
    for _ in range(2):
        load_waiting_days(drop, warehouse)
    assert warehouse.snapshot().number == 3
    assert collect_as_strings(
        reconcile_files(drop, warehouse.snapshot()).drop("file_name")
    ) == [
        ("0", "0.00", "0", "transactions_03032024_1.txt.backup"),
        ("1", "10.00", "1", "transactions_02032024_1.txt.backup"),
        ("2", "20.00", "0", "transactions_01032024_1.txt.backup"),
    ]


def test_archiving_resumes_partial_move_and_preserves_checksums(drop, drop_dir):
    write_delivery(drop_dir, 1, [line()], ["ann"], CITIES)
    (drop_dir / "terminals_empty.xlsx").touch()
    (drop_dir / "~$terminals.xlsx").write_bytes(b"lock")
    checksums_before = collect_as_strings(
        compute_checksums(drop), "file_name", "size_bytes", "sha256"
    )
    delivery = drop.waiting()
    (drop_dir / f"archive/{FIRST}").mkdir(parents=True)
    (drop_dir / delivery.files[0].name).rename(
        drop_dir / f"archive/{FIRST}/{delivery.files[0].name}.backup"
    )
    for _ in range(2):
        drop.archive(delivery)
    assert (
        collect_as_strings(compute_checksums(drop), "file_name", "size_bytes", "sha256")
        == checksums_before
    )
    assert list_file_names(drop_dir) == ["~$terminals.xlsx"]


@pytest.mark.parametrize("kind", ["passport_blacklist", "terminals"])
def test_truncated_workbook_blocks_publishing_and_archiving(
    drop, drop_dir, warehouse, source, kind
):
    write_delivery(drop_dir, 1, [line()], ["ann"], CITIES)
    truncate_file(drop_dir / f"{kind}_01032024_1.xlsx")
    with pytest.raises(UnreadableWorkbookError, match=f"{kind}_01032024_1.xlsx"):
        run_night(drop, warehouse, FIRST, source)
    with pytest.raises(UnreadableWorkbookError, match=f"{kind}_01032024_1.xlsx"):
        run_on_files(drop, warehouse, source, get_run_time(FIRST))
    assert warehouse.snapshot().tables() == [] and len(list_file_names(drop_dir)) == 3


def test_strict_mode_rejects_value_exceeding_max_length(
    drop, drop_dir, warehouse, source
):
    write_delivery(drop_dir, 1, [line()], ["ann" + " " * 300], {"A": "x" * 201})
    with pytest.raises(ValueTooLongError, match="dim_terminals.*terminal_city"):
        run_night(drop, warehouse, FIRST, source, strict=True)
    assert warehouse.snapshot().tables() == []


def test_redelivered_file_is_archived_only_if_unchanged(drop, drop_dir, warehouse):
    for office in (1, 2):
        write_delivery(drop_dir, 1, [line(f"a{office}")], office=office)
    load_waiting_days(drop, warehouse)
    for office, trans_id in {1: "a1", 2: "b2", 3: "a3"}.items():
        write_delivery(drop_dir, 1, [line(trans_id)], office=office)
    with pytest.raises(ChangedFileError, match="^transactions_01032024_2.txt changed"):
        load_waiting_days(drop, warehouse)
    assert list_file_names(drop_dir) == ["transactions_01032024_2.txt"]
    assert collect_as_strings(warehouse.read("fact_transactions"), "trans_id") == [
        ("a1",),
        ("a2",),
        ("a3",),
    ]


def test_history_job_advances_watermarks_and_does_not_archive_changed_workbook(
    drop, drop_dir, warehouse, source
):
    write_delivery(drop_dir, 1, [line()], ["ann"], CITIES)
    run_on_files(drop, warehouse, source, get_run_time(FIRST))
    assert (
        read_fraud_report(warehouse) == [("2024-03-02", "1", "ann")]
        and warehouse.read("load_marks").count() == 4
    )
    write_delivery(drop_dir, 1, passports=["ann", "bob"])
    with pytest.raises(ChangedFileError, match="passport_blacklist_01032024_1.xlsx"):
        run_on_files(drop, warehouse, source, get_run_time(FIRST))
    assert list_file_names(drop_dir) == ["passport_blacklist_01032024_1.xlsx"]


def test_file_name_with_colon_loads_and_partial_upload_blocks_its_day(
    drop, drop_dir, warehouse
):
    write_delivery(drop_dir, 1, [line()], office="12:30")
    write_delivery(drop_dir, 2, [line()])
    (drop_dir / "transactions_02032024.txt._COPYING_").write_text(f"header\n{line()}")
    with pytest.raises(SkippedFileError, match="transactions_02032024.txt._COPYING_$"):
        load_waiting_days(drop, warehouse)
    assert collect_as_strings(warehouse.read("fact_transactions"), "file_name") == [
        ("transactions_01032024_12:30.txt",)
    ]
    assert list_file_names(drop_dir) == [
        "transactions_02032024.txt._COPYING_",
        "transactions_02032024_1.txt",
    ]


def test_rerun_does_not_duplicate_quarantined_lines_from_undated_file(
    drop, drop_dir, warehouse
):
    drop_dir.mkdir()
    (drop_dir / "transactions.txt").write_text("header\nbad")
    for _ in range(2):
        with warehouse.release() as release:
            replace_transactions(release, drop.waiting())
    assert collect_as_strings(warehouse.read("quarantined_lines"), "line") == [("bad",)]


def test_archive_listing_is_limited_to_requested_day(drop, drop_dir, monkeypatch):
    for day in (1, 2):
        write_delivery(drop_dir, day, [line()])
    drop.archive(drop.waiting())
    listed_files = []
    original_list_folder = drop_folder.list_folder
    monkeypatch.setattr(
        drop_folder,
        "list_folder",
        lambda uri: listed_files.extend(original_list_folder(uri)[0])
        or original_list_folder(uri),
    )
    assert len(drop.deliveries_of([SECOND])[SECOND]) == 1 and listed_files == [
        "transactions_02032024_1.txt.backup"
    ]


def test_snapshots_are_published_only_from_valid_workbooks(
    drop, drop_dir, warehouse, caplog
):
    write_delivery(drop_dir, 1, [line()], passports=["ann"])
    write_delivery(drop_dir, 2, [line()], ["ann", "ann", "bob" + " " * 300], CITIES)
    write_delivery(drop_dir, 2, passports=[], office=2)
    write_delivery(
        drop_dir, 3, passports=["ann"], cities={"A": "x" * 201, "B": "Bexley"}
    )
    truncate_file(drop_dir / "passport_blacklist_03032024_1.xlsx")
    (drop_dir / "terminals_03032024_2.xlsx").write_bytes(
        build_workbook({"Terminals": sheet_xml()})
    )
    published_state = ("2024-03-02", "3", "2")
    assert collect_as_strings(publish_snapshots(drop, warehouse).drop("file_date")) == [
        (
            "passport_blacklist_01032024_1.xlsx",
            "ok",
            "1",
            "missing_input",
            None,
            "0",
            "0",
        ),
        (
            "passport_blacklist_02032024_1.xlsx",
            "ok",
            "3",
            "published",
            *published_state,
        ),
        (
            "passport_blacklist_02032024_2.xlsx",
            "ok",
            "0",
            "published",
            *published_state,
        ),
        (
            "passport_blacklist_03032024_1.xlsx",
            "unreadable",
            "0",
            "refused",
            *published_state,
        ),
        ("terminals_02032024_1.xlsx", "ok", "2", "published", *published_state),
        ("terminals_03032024_1.xlsx", "overlong", "2", "refused", *published_state),
        ("terminals_03032024_2.xlsx", "no_sheet", "0", "refused", *published_state),
    ]
    assert all(
        f"({status})" in caplog.text
        for status in ("unreadable", "overlong", "no_sheet")
    )
    assert [name for name in list_file_names(drop_dir) if "02032024" in name] == [
        "transactions_02032024_1.txt"
    ]
    assert len(list_file_names(drop_dir)) == 6
    assert ("dim_terminals", f"{SECOND} 00:00:00") in collect_as_strings(
        warehouse.read("load_marks"), "table_name", "max_update_dt"
    )
