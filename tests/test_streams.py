"""Streaming tests for late data, failure recovery and replayed batches. The malformed lines are synthetic."""

from dataclasses import replace
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from nightledger.errors import UnsupportedFileNameError
from nightledger.fraud.holders import Holders
from nightledger.plans.file_loads import load_waiting_days
from nightledger.schemas import SCHEMAS
from nightledger.sources.tables import ParquetTables
from nightledger.streaming import cards, documents, intake, terminals
from nightledger.streaming.queries import (
    stream_deduplicate_transactions,
    stream_terminal_upsert,
)
from nightledger.streaming.report import continuous_report
from tests.files import truncate_file, write_delivery, line, list_file_names
from tests.support import (
    make_arrow_table,
    merge_tables,
    frame,
    make_cardholder_rows,
    make_transaction,
    plan_of,
    collect_as_strings,
    write_tables,
)


class FileStreamSource:
    """A streaming source for one table, to which tests append one Parquet file at a time."""

    def __init__(self, spark, base_dir, table="fact_transactions"):
        self.folder, self.table = base_dir / table, table
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(str(self.folder))

    def send(self, job, *rows):
        pq.write_table(
            make_arrow_table(self.table, rows), self.folder / f"{uuid4().hex}.parquet"
        )
        job.catch_up()


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path)


@pytest.fixture
def holders(spark, tmp_path):
    tables = merge_tables(
        make_cardholder_rows("ann", valid_to="2020-01-01"), make_cardholder_rows("bob")
    )
    return Holders.of(
        ParquetTables(spark, write_tables(tmp_path / "dimensions", **tables))
    )


def crash(*arguments):
    raise RuntimeError("the application was lost")


def make_transaction_on_day(day, time, *args, delivered=None, card="ann", **overrides):
    file_date = f"2024-03-{delivered or day:02d}"
    return make_transaction(
        card, f"2024-03-{day:02d} {time}", *args, file_date=file_date, **overrides
    )


def test_late_rows_open_then_retract_probing_alert_across_midnight(feed, warehouse):
    job = cards.probing_alerts(feed.stream, warehouse)
    feed.send(
        job,
        make_transaction_on_day(1, "23:50", "SUCCESS", 100),
        make_transaction_on_day(1, "23:55", "REJECT", 90),
        make_transaction_on_day(2, "00:10", "REJECT", 70),
    )
    feed.send(job, make_transaction_on_day(4, "12:00"))
    feed.send(job, make_transaction_on_day(2, "00:00", "REJECT", 80, delivered=4))
    assert collect_as_strings(
        warehouse.read("probing_alerts"), "first_ts", "status"
    ) == [("2024-03-01 23:50:00", "open")]
    feed.send(job, make_transaction_on_day(2, "00:05", delivered=4))
    assert warehouse.read("probing_alerts").isEmpty()


def test_two_city_alerts_span_long_gaps_and_quarantine_late_or_invalid_rows(
    spark, feed, warehouse
):
    terminals_df = frame(
        spark,
        "dim_terminals",
        [
            {"terminal_id": terminal_id, "terminal_city": terminal_id}
            for terminal_id in "AB"
        ],
    )
    job = cards.two_city_alerts(feed.stream, terminals_df, warehouse)
    feed.send(
        job,
        make_transaction_on_day(1, "08:00", terminal="B"),
        make_transaction_on_day(1, "10:00"),
        make_transaction_on_day(9, "10:00", card="bob"),
    )
    feed.send(
        job,
        make_transaction_on_day(11, "10:30", terminal="B"),
        make_transaction_on_day(14, "10:00", card=None),
        make_transaction_on_day(31, "10:00", delivered=14),
    )
    feed.send(
        job,
        make_transaction_on_day(11, "05:00", delivered=14),
        make_transaction_on_day(11, "06:00"),
        make_transaction("ann", None, file_date="2024-03-14"),
    )
    alerts = collect_as_strings(
        warehouse.read("two_city_alerts"), "from_city", "gap_seconds", "status"
    )
    assert alerts == [("A", str(10 * 86400 + 1800), "final")]
    reasons = collect_as_strings(warehouse.read("two_city_alerts_set_aside"), "reason")
    assert reasons == list(
        zip(["dated_ahead", "day_closed", "no_card", "no_time", "too_late"])
    )


def test_late_row_merges_two_bursts(feed, warehouse):
    job = cards.card_bursts(feed.stream, warehouse)
    feed.send(
        job,
        make_transaction_on_day(1, "23:30"),
        make_transaction_on_day(1, "23:40"),
        make_transaction_on_day(2, "00:20"),
        make_transaction_on_day(2, "00:40:01"),
        make_transaction_on_day(4, "12:00"),
    )
    assert warehouse.read("card_bursts").isEmpty()
    feed.send(job, make_transaction_on_day(2, "00:00", "REJECT", delivered=4))
    bursts = collect_as_strings(
        warehouse.read("card_bursts"), "first_ts", "last_ts", "operations", "rejects"
    )
    assert bursts == [("2024-03-01 23:30:00", "2024-03-02 00:20:00", "4", "1")]


def test_windows_stay_open_through_grace_period_despite_future_timestamps(
    feed, warehouse
):
    job = terminals.reject_windows(feed.stream, warehouse)
    future_dated_row = make_transaction(
        "ann", "2034-01-01 10:00:00", file_date="2024-03-01"
    )
    feed.send(
        job,
        *[make_transaction_on_day(1, "00:00", "REJECT")] * 3,
        make_transaction_on_day(3, "23:59:59"),
        future_dated_row,
    )
    feed.send(job, make_transaction_on_day(3, "12:00"))
    feed.send(
        job,
        make_transaction_on_day(1, "00:00", "REJECT", None, delivered=3),
        make_transaction_on_day(1, "00:20", delivered=3),
    )
    assert collect_as_strings(
        warehouse.read("reject_windows"),
        "window_start",
        "transactions",
        "rejects",
        "rejected_amt",
    ) == [
        ("2024-02-29 23:20:00", "4", "4", "300.00"),
        ("2024-02-29 23:40:00", "5", "4", "300.00"),
        ("2024-03-01 00:00:00", "5", "4", "300.00"),
    ]


@pytest.mark.parametrize("fatal_step", ["apply", "afterwards"])
def test_batch_is_applied_exactly_once_on_failure_before_or_after_publish(
    feed, warehouse, fatal_step
):
    job = intake.unique_transactions(feed.stream, warehouse)
    with pytest.raises(StreamingQueryException, match="the application was lost"):
        feed.send(
            replace(job, **{fatal_step: crash}),
            make_transaction_on_day(1, "10:00", trans_id="a"),
            make_transaction_on_day(1, "10:00", trans_id=None),
        )
    feed.send(
        job,
        make_transaction_on_day(2, "09:00", trans_id="a"),
        make_transaction_on_day(2, "11:00", trans_id="b"),
        make_transaction_on_day(2, "10:00", trans_id="b"),
    )
    assert collect_as_strings(
        warehouse.read("unique_transactions"), "trans_id", "trans_date"
    ) == [
        ("a", "2024-03-01 10:00:00"),
        ("b", "2024-03-02 10:00:00"),
        (None, "2024-03-01 10:00:00"),
    ]


def test_stream_rejects_tables_written_with_another_checkpoint(feed, warehouse):
    with warehouse.release() as release:
        release.notes |= {"card_bursts.stream": "another", "card_bursts.batch": 5}
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        feed.send(
            cards.card_bursts(feed.stream, warehouse),
            make_transaction_on_day(1, "10:00"),
        )


def test_late_transaction_updates_alert_first_timestamp(
    spark, feed, warehouse, holders
):
    job = documents.person_alerts(
        feed.stream, holders, frame(spark, "blacklist_rows", []), warehouse
    )
    feed.send(
        job,
        make_transaction_on_day(20, "10:00"),
        make_transaction_on_day(20, "10:00", card="bob"),
    )
    feed.send(job, make_transaction_on_day(1, "10:00", delivered=21))
    alerts = collect_as_strings(
        warehouse.read("document_alerts"), "passport", "first_ts", "last_ts"
    )
    assert alerts == [("ann", "2024-03-01 10:00:00", "2024-03-20 10:00:00")]


@pytest.mark.parametrize("operations_first", [True, False])
def test_blacklist_matches_are_independent_of_stream_arrival_order(
    spark, tmp_path, feed, warehouse, holders, operations_first
):
    blacklist_feed = FileStreamSource(spark, tmp_path, "blacklist_rows")
    job = documents.blacklist_matches(
        feed.stream, blacklist_feed.stream, holders, warehouse
    )
    transaction_batches = [
        (feed, make_transaction_on_day(1, "10:00")),
        (
            feed,
            make_transaction_on_day(7, "10:00"),
            make_transaction_on_day(1, "10:00", delivered=7),
        ),
    ]
    blacklist_batches = [
        (blacklist_feed, {"passport_num": "ann", "file_date": f"2024-03-0{day}"})
        for day in (6, 5)
    ]
    for stream, *rows in (
        transaction_batches + blacklist_batches
        if operations_first
        else blacklist_batches + transaction_batches
    ):
        stream.send(job, *rows)
    matches = collect_as_strings(
        warehouse.read("blacklist_matches"), "trans_date", "detected_on"
    )
    assert matches == [
        ("2024-03-01 10:00:00", "2024-03-05"),
        ("2024-03-07 10:00:00", "2024-03-07"),
    ]


def test_older_terminal_file_does_not_overwrite_newer_data(spark, tmp_path, warehouse):
    feed = FileStreamSource(spark, tmp_path, "terminal_rows")
    job = terminals.current_terminals(feed.stream, warehouse)
    for day, city in [(2, None), (1, "Alton")]:
        feed.send(
            job,
            {"terminal_id": "T", "file_date": f"2024-03-0{day}", "terminal_city": city},
        )
    current_rows = collect_as_strings(
        warehouse.read("current_terminals"), "terminal_city", "first_seen", "last_seen"
    )
    assert current_rows == [(None, "2024-03-01", "2024-03-02")]


def test_resumed_replay_appends_only_new_days(spark, tmp_path, warehouse):
    for num_days in (1, 2, 2):
        rows = [
            make_transaction_on_day(day, "10:00", trans_id=None)
            for day in range(1, num_days + 1)
        ]
        data_dir = write_tables(tmp_path / uuid4().hex, fact_transactions=rows)
        assert (
            stream_deduplicate_transactions(spark, data_dir, warehouse.uri).count()
            == num_days
        )


def test_resumed_replay_with_late_file_matches_fresh_replay(spark, tmp_path, warehouse):
    rows = [
        {
            "terminal_id": terminal_id,
            "file_name": f"terminals {terminal_id}",
            "file_date": "2024-03-01",
        }
        for terminal_id in ("T1", "T2")
    ]
    stream_terminal_upsert(
        spark, write_tables(tmp_path / "early", terminal_rows=rows[:1]), warehouse.uri
    )
    full_data_dir = write_tables(tmp_path / "late", terminal_rows=rows)
    resumed_rows = collect_as_strings(
        stream_terminal_upsert(spark, full_data_dir, warehouse.uri)
    )
    assert len(resumed_rows) == 2 and resumed_rows == collect_as_strings(
        stream_terminal_upsert(spark, full_data_dir)
    )


def test_blacklist_lookup_reads_only_matching_bucket_of_stored_successes(
    spark, tmp_path, feed, warehouse, holders
):
    job = documents.blacklist_matches(
        feed.stream,
        FileStreamSource(spark, tmp_path, "blacklist_rows").stream,
        holders,
        warehouse,
    )
    feed.send(
        job,
        *(
            make_transaction_on_day(1, "10:00", card=card)
            for card in ("ann", *"abcdefgh")
        ),
    )
    successes_df = documents.read_stored_successes(
        warehouse.snapshot(), frame(spark, "dim_cards", [{"card_num": "ann"}])
    )
    assert (
        len(successes_df.inputFiles())
        == 1
        < len(warehouse.read(documents.SUCCESSES_TABLE).inputFiles())
    )
    assert "EqualTo(card_num,ann)" in plan_of(successes_df) and collect_as_strings(
        successes_df, "card_num"
    ) == [("ann",)]


def test_intake_archives_only_loaded_files_and_recovers_from_crash_after_archiving(
    drop, drop_dir, warehouse, caplog
):
    job = intake.transaction_intake(drop, warehouse)
    write_delivery(drop_dir, 1, [line("a"), "bad"], ["ann"])
    with pytest.raises(StreamingQueryException):
        replace(job, apply=crash).catch_up()
    assert not (drop_dir / "archive").exists()
    with pytest.raises(StreamingQueryException):
        replace(job, afterwards=lambda batch: crash(job.afterwards(batch))).catch_up()
    assert list_file_names(drop_dir / "archive/2024-03-01") == [
        "transactions_01032024_1.txt.backup"
    ]

    write_delivery(drop_dir, 1, [line("sent again")])
    write_delivery(drop_dir / "2024-03-02", 2, [line("b")])
    (drop_dir / "transactions_empty.txt").touch()
    job.catch_up()
    fact_rows = collect_as_strings(
        warehouse.read("fact_transactions"), "trans_id", "file_date"
    )
    assert fact_rows == [("a", "2024-03-01"), ("b", "2024-03-02")]
    assert collect_as_strings(warehouse.read("quarantined_lines"), "line_no") == [
        ("3",)
    ]
    assert list_file_names(drop_dir) == [
        "passport_blacklist_01032024_1.xlsx",
        "transactions_01032024_1.txt",
    ]
    assert "transactions_01032024_1.txt changed" in caplog.text


def test_intake_rejects_file_name_with_colon_and_resumes_after_batch_load(
    drop, drop_dir, warehouse
):
    write_delivery(drop_dir, 1, [line("a")])
    (drop_dir / "transactions_01032024_1.txt").rename(
        drop_dir / "transactions_01032024_12:30.txt"
    )
    with pytest.raises(
        UnsupportedFileNameError, match="transactions_01032024_12:30.txt"
    ):
        intake.transaction_intake(drop, warehouse)
    load_waiting_days(drop, warehouse)
    write_delivery(drop_dir, 2, [line("b")])
    intake.transaction_intake(drop, warehouse).catch_up()
    assert collect_as_strings(warehouse.read("fact_transactions"), "trans_id") == [
        ("a",),
        ("b",),
    ]


@pytest.mark.parametrize(
    "load",
    [load_waiting_days, lambda *args: intake.transaction_intake(*args).catch_up()],
)
def test_loads_files_with_same_name_from_different_days(
    drop, drop_dir, warehouse, load
):
    for days in ("12", "3"):
        for day in days:
            write_delivery(drop_dir / f"2024-03-0{day}", 9, [line(day)])
        load(drop, warehouse)
    fact_rows = collect_as_strings(
        warehouse.read("fact_transactions"), "trans_id", "file_date"
    )
    assert fact_rows == [(day, f"2024-03-0{day}") for day in "123"]


def test_glob_characters_in_file_names_do_not_cause_duplicate_loads(
    drop, drop_dir, warehouse
):
    for office in ("1", "1[2]", "{3}"):
        write_delivery(drop_dir, 1, [line(office)], office=office)
    intake.transaction_intake(drop, warehouse).catch_up()
    assert collect_as_strings(warehouse.read("fact_transactions"), "trans_id") == [
        ("1",),
        ("1[2]",),
        ("{3}",),
    ]


def test_report_updates_when_files_arrive_out_of_order(
    drop, drop_dir, warehouse, source
):
    def refresh_findings():
        continuous_report(drop, source, warehouse).catch_up()
        return collect_as_strings(
            warehouse.read("rep_fraud"), "report_dt", "event_type", "passport"
        )

    write_delivery(
        drop_dir,
        2,
        [line(card="ann"), line(card="bob"), line(card="bob", terminal="B")],
    )
    assert refresh_findings() == []
    write_delivery(drop_dir, 1, passports=["ann"], cities={"A": "Alton", "B": "Bexley"})
    assert refresh_findings() == [
        ("2024-03-03", "1", "ann"),
        ("2024-03-03", "3", "bob"),
    ]
    write_delivery(drop_dir, 2, passports=[])
    write_delivery(drop_dir, 3, cities={"A": "Alton"})
    (drop_dir / "transactions_undated.txt").write_text(line())
    assert refresh_findings() == [("2024-03-03", "3", "bob")]
    assert collect_as_strings(warehouse.read("dim_terminals"), "terminal_id") == [
        ("A",)
    ]
    assert list_file_names(drop_dir) == ["transactions_undated.txt"]


def test_report_preserves_findings_while_workbooks_are_unreadable(
    drop, drop_dir, warehouse, source
):
    def refresh_findings():
        continuous_report(drop, source, warehouse).catch_up()
        return collect_as_strings(warehouse.read("rep_fraud"), "event_type", "passport")

    write_delivery(drop_dir, 1, passports=["ann"], cities={"A": "Alton", "B": "Bexley"})
    write_delivery(
        drop_dir,
        2,
        [line(card="ann"), line(card="bob"), line(card="bob", terminal="B")],
    )
    assert refresh_findings() == [("1", "ann"), ("3", "bob")]
    staging_layout = warehouse.snapshot().layout("stg_clients")

    write_delivery(drop_dir, 2, passports=["ann"], cities={"B": "Bexley"})
    corrupt_files = list_file_names(drop_dir)
    for name in corrupt_files:
        truncate_file(drop_dir / name)
    write_delivery(drop_dir, 2, cities={"A": "Alton"}, office=2)
    assert refresh_findings() == [("1", "ann"), ("3", "bob")]
    assert (
        list_file_names(drop_dir) == corrupt_files
        and warehouse.read("dim_terminals").count() == 2
    )

    write_delivery(drop_dir, 2, passports=["bob"], cities={"B": "Bexley"})
    write_delivery(drop_dir, 2, [], office=2)
    assert refresh_findings() == [("1", "bob"), ("3", "bob")]
    assert (
        list_file_names(drop_dir) == []
        and warehouse.snapshot().layout("stg_clients") == staging_layout
    )
