"""Tests for the command-line interface."""

import pytest

from nightledger.cli import main
from tests.files import write_delivery, line, list_file_names
from tests.support import collect_as_strings

pytestmark = pytest.mark.usefixtures("spark")


def test_nightly_continues_after_incomplete_day_but_exits_nonzero(
    drop_dir, warehouse, source, capsys
):
    write_delivery(drop_dir, 1, [line()])
    write_delivery(drop_dir, 2, [line()], ["ann"], {})
    assert (
        main(
            [
                "nightly",
                "--drop",
                str(drop_dir),
                "--warehouse",
                warehouse.uri,
                "--source",
                source.folder,
            ]
        )
        == 1
    )
    assert main(["sql", "select fio from rep_fraud", "--warehouse", warehouse.uri]) == 0
    stdout = capsys.readouterr().out
    assert (
        "2024-03-01 missing_input" in stdout
        and "2024-03-02 published" in stdout
        and "ann F P" in stdout
    )


def test_history_detects_city_change_across_midnight_and_retains_blacklist_entries(
    drop_dir, warehouse, source
):
    args = [
        "history",
        "--drop",
        str(drop_dir),
        "--warehouse",
        warehouse.uri,
        "--source",
        source.folder,
        "--date",
    ]
    write_delivery(drop_dir, 1, [line("1", "2024-03-01 23:50:00")], ["bob"])
    assert main([*args, "2024-03-01"]) == 1
    write_delivery(drop_dir, 1, cities={"A": "Alton"})
    assert main([*args, "2024-03-01"]) == 0
    write_delivery(
        drop_dir,
        2,
        [line("2", "2024-03-02 00:10:00", terminal="B"), line(card="bob")],
        [],
        {"B": "Bexley"},
    )
    assert main([*args, "2024-03-02"]) == main([*args, "2024-03-02"]) == 0
    fraud_events = collect_as_strings(
        warehouse.read("rep_fraud"), "report_dt", "event_type", "passport"
    )
    assert fraud_events == [("2024-03-03", "1", "bob"), ("2024-03-03", "3", "ann")]
    assert warehouse.snapshot().number == 2 and list_file_names(drop_dir) == []


def test_append_and_maintenance_commands(drop_dir, tmp_path, warehouse, capsys):
    for day in (1, 2):
        write_delivery(drop_dir, day, [line()])
    main(
        [
            "append",
            "--drop",
            str(drop_dir),
            "--archive",
            str(tmp_path / "done"),
            "--warehouse",
            warehouse.uri,
        ]
    )
    main(["compact", "fact_transactions", "--warehouse", warehouse.uri])
    main(["superseded", "--keep", "1", "--warehouse", warehouse.uri])
    assert capsys.readouterr().out.count("/fact_transactions/") == 2
    assert (
        warehouse.read("fact_transactions").count()
        == len(list(tmp_path.glob("done/*/*.backup")))
        == 2
    )


def test_query_accepts_only_supported_options(spark, sample_dir, tmp_path):
    options = [
        "--data",
        sample_dir,
        "--run-time",
        "2024-06-01",
        "--output",
        str(tmp_path / "result"),
    ]
    assert main(["query", "expiry_watchlist", *options]) == 0
    run_dates = (
        spark.read.parquet(str(tmp_path / "result"))
        .selectExpr("expires_on - days_left")
        .distinct()
    )
    assert collect_as_strings(run_dates) == [("2024-06-01",)]
    with pytest.raises(SystemExit, match="takes no run_time"):
        main(["query", "card_velocity", *options])
