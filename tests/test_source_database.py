"""Tests for JDBC extraction, using the embedded Derby database that ships with Spark."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from nightledger.plans.marks import filter_changed_since
from nightledger.schemas import CARDS
from nightledger.sources.source_system import extract
from nightledger.sources.tables import JdbcTables
from tests.support import frame, plan_of, collect_as_strings

JDBC_URL = "jdbc:derby:memory:source;create=true"
CARD_ROWS = [
    {"card_num": f"{n} ", "account": "a", "create_dt": f"2024-01-{n} 10:00:00.25"}
    for n in range(10, 30)
]


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    spark._jvm.System.setProperty(
        "derby.system.home", str(tmp_path_factory.mktemp("derby"))
    )
    cards_df = frame(
        spark, "source_cards", [*CARD_ROWS, {"card_num": "undated ", "account": "a"}]
    )
    cards_df.toDF(*map(str.upper, cards_df.columns)).write.jdbc(JDBC_URL, "cards")
    return JdbcTables(
        spark, {"source_cards": "cards"}, {"url": JDBC_URL}, connections=4
    )


def test_partitioned_read_returns_each_row_once(database):
    cards_df = extract(database, CARDS)
    assert (
        cards_df.rdd.getNumPartitions() == 4
        and dict(cards_df.dtypes)["create_dt"] == "timestamp_ntz"
    )
    expected = [
        (row["card_num"].strip(), row["create_dt"] + "0000") for row in CARD_ROWS
    ]
    assert collect_as_strings(cards_df, "card_num", "create_dt") == [
        *expected,
        ("undated", None),
    ]


def test_backdated_row_does_not_skew_partitions(spark, database):
    cards_df = frame(
        spark,
        "source_cards",
        [*CARD_ROWS, {"card_num": "old ", "create_dt": "1970-01-01"}],
    )
    cards_df.toDF(*map(str.upper, cards_df.columns)).write.jdbc(JDBC_URL, "back_dated")
    extracted_df = replace(database, names={"source_cards": "back_dated"}).read(
        "source_cards"
    )
    partition_sizes = [
        row_count
        for _, row_count in extracted_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sorted(partition_sizes) == [5, 5, 5, 6]


def test_watermark_filter_is_pushed_down_to_database(database):
    changed_df = filter_changed_since(
        extract(database, CARDS), datetime(2024, 1, 28, 10)
    )
    assert "GreaterThan(CREATE_DT" in plan_of(changed_df)
    assert collect_as_strings(changed_df, "card_num") == [
        ("28",),
        ("29",),
        ("undated",),
    ]
