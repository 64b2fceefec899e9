"""Test sketch estimates against exact results on inputs that exceed sketch capacity."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from nightledger.analytics import queries
from nightledger.analytics.estimates import QUANTILES
from tests.support import make_transaction, run_sql, collect_as_strings, write_tables


@pytest.fixture(scope="module")
def crowd():
    rng = random.Random(3)

    def random_key():
        return rng.choice(
            [None, "", str(int(rng.paretovariate(0.5))), *[str(rng.random())] * 5]
        )

    def random_amount():
        return (
            Decimal(
                rng.choice(
                    [10**18 - 1 - rng.randrange(999), rng.randrange(-999, 10**6)]
                )
            )
            / 100
        )

    timestamps = [f"2024-03-0{day} 10:00:00" for day in (1, 2, 3)]
    terminals = ((random_key() or "")[:3] or None for _ in range(120_000))
    rows = [
        make_transaction(
            random_key(), rng.choice(timestamps), "REJECT", random_amount(), terminal
        )
        for terminal in terminals
    ]
    return [
        *rows,
        make_transaction("ann", None, None, None),
        make_transaction("ann", None, None, 0, oper_type="CASH_IN"),
    ]


@pytest.fixture(scope="module", params=["sample", "crowd"])
def folder(request, sample_dir, crowd, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    return write_tables(tmp_path_factory.mktemp("crowd"), fact_transactions=crowd)


def test_distinct_card_estimates_are_within_five_percent(spark, folder):
    _, exact_counts = run_sql(
        folder,
        """select terminal, file_date, count(*), count(distinct card_num) from fact_transactions
        where card_num is not null and terminal is not null group by grouping sets (terminal, file_date, ())""",
    )
    estimates = {
        (row.terminal, row.file_date): row
        for row in queries.approx_active_cards(spark, folder).collect()
    }
    assert len(estimates) == len(exact_counts)
    for terminal, day, transaction_count, card_count in exact_counts:
        assert estimates[terminal, day][-2:] == (
            transaction_count,
            pytest.approx(card_count, rel=0.05),
        )


def test_distinct_card_estimates_ignore_row_order_and_duplicates(
    spark, tmp_path, crowd
):
    variants = {"once": crowd[:30_000], "twice": crowd[:30_000][::-1] * 2}
    data_dirs = [
        write_tables(tmp_path / name, fact_transactions=rows)
        for name, rows in variants.items()
    ]
    baseline, duplicated = (
        collect_as_strings(
            queries.approx_active_cards(spark, data_dir).drop("transactions")
        )
        for data_dir in data_dirs
    )
    assert baseline == duplicated


def test_quantiles_are_observed_amounts_within_rank_error(spark, folder):
    groups = defaultdict(list)
    for *group_key, amt in run_sql(
        folder, "select oper_type, oper_result, amt from fact_transactions order by amt"
    )[1]:
        groups[tuple(group_key)] += [amt] * (amt is not None)
    estimates = queries.approx_amount_quantiles(spark, folder).collect()
    assert len(estimates) == sum(map(bool, groups.values()))
    for row in estimates:
        amounts = groups[row.oper_type, row.oper_result]
        assert (row.transactions, row.min_amt, row.max_amt) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for name, quantile in QUANTILES.items():
            low_rank = bisect_left(amounts, row[name])
            high_rank = bisect_right(amounts, row[name])
            assert (
                low_rank < high_rank
                and low_rank / len(amounts) <= quantile + 0.0005
                and high_rank / len(amounts) >= quantile - 0.0005
            )


def test_frequent_rejects_include_all_heavy_hitters_and_no_rare_keys(spark, folder):
    estimates = queries.approx_frequent_rejects(spark, folder).collect()
    for key_type, column in {"card": "card_num", "terminal": "terminal"}.items():
        _, rejects = run_sql(
            folder,
            f"select {column} from fact_transactions where oper_result = 'REJECT'",
        )
        counts = Counter(value for (value,) in rejects if value is not None)
        total, heavy_hitters = counts.total(), {
            row.key_value: row for row in estimates if row.key_type == key_type
        }
        assert {
            value for value, count in counts.items() if count >= total / 1000
        } <= heavy_hitters.keys()
        for value, row in heavy_hitters.items():
            assert row.total_rejects == total and counts[value] >= total / 2000
            assert abs(row.approx_rejects - counts[value]) <= total / 2000


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_active_cards,
        queries.approx_amount_quantiles,
        queries.approx_frequent_rejects,
    ],
)
def test_empty_input_returns_no_estimates(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []
