"""Rule 4: amount probing, where decreasing amounts are tried on a card to find one that is approved."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nightledger.functions.clock import seconds_between
from nightledger.operators.ranking import rank_by_counts
from nightledger.operators.sequences import SliceBoundaries, KeyedSequences
from nightledger.operators.skew import Sample, fits_broadcast, input_size_bytes
from nightledger.storage.scratch import materialize

OPERATION_ORDER = ("trans_date", "trans_id", "amt", "oper_result")
PROBING_WINDOW_SECONDS = 20 * 60

# Results of consecutive transactions, oldest first. The report uses the first pattern.
SUCCESS_THEN_REJECTS = ("SUCCESS", "REJECT", "REJECT", "REJECT")
REJECTS_THEN_SUCCESS = ("REJECT", "REJECT", "REJECT", "SUCCESS")

# Rows with a null timestamp sort last, so they can neither belong to a match nor interrupt one.
_HAS_TIMESTAMP = "trans_date is not null"
# A high estimate for Parquet. It avoids counting the fact table before sampling.
_STORED_BYTES_PER_OPERATION = 40


def _lag_column_name(column: str, offset: int) -> str:
    return f"{column}_{offset}" if offset else column


def sample_hot_cards(
    transactions: DataFrame, terminals: DataFrame | None = None
) -> SliceBoundaries:
    """Find hot cards and their time slice boundaries from a single sample shared by rules 3 and 4.

    If `terminals` is too large to broadcast, the sample is also used to detect hot terminals.
    """
    share_sample = terminals is not None and not fits_broadcast(terminals)
    sample_input = (
        transactions.select("card_num", "trans_date", "terminal")
        if share_sample
        else transactions
    )
    sample = Sample(
        sample_input,
        input_size_bytes(transactions) // _STORED_BYTES_PER_OPERATION,
        share_sample,
    )
    return SliceBoundaries(
        sample, "card_num", along=["trans_date"], among=_HAS_TIMESTAMP
    )


def build_card_sequences(transactions: DataFrame) -> KeyedSequences:
    """Build per-card transaction sequences in the sort order used by rule 4."""
    return KeyedSequences(
        transactions.select("card_num", *OPERATION_ORDER), ["card_num"], OPERATION_ORDER
    )


def find_probing_matches(
    transactions: DataFrame,
    pattern: Sequence[str] = SUCCESS_THEN_REJECTS,
    seconds: int = PROBING_WINDOW_SECONDS,
    scope: Sequence[str] = (),
    keep: Sequence[str] = (),
    hot_cards: SliceBoundaries | None = None,
) -> DataFrame:
    """Return transactions that complete `pattern` with strictly decreasing amounts within `seconds` (inclusive).

    Adds `first_ts` and `first_amt` from the match's first transaction, and `span_seconds`. Each group of the `scope`
    columns is evaluated independently. The `keep` columns are included in the output and act as sort tie-breakers.
    """
    partition_cols = ["card_num", *scope]
    order_cols = [*OPERATION_ORDER, *keep]
    timestamped = transactions.where(_HAS_TIMESTAMP).selectExpr(
        *partition_cols, *order_cols
    )
    sequences = KeyedSequences(
        timestamped,
        partition_cols,
        order_cols,
        sample_hot_cards(transactions) if hot_cards is None else hot_cards,
    )
    max_lag = len(pattern) - 1
    result_conditions = (
        f"{_lag_column_name('oper_result', max_lag - i)} = '{result}'"
        for i, result in enumerate(pattern)
    )
    amount_conditions = (
        f"{_lag_column_name('amt', offset)} < {_lag_column_name('amt', offset + 1)}"
        for offset in range(max_lag)
    )
    time_condition = f"cast(trans_date - {_lag_column_name('trans_date', max_lag)} as bigint) <= {seconds}"
    lag_cols = ("trans_date", "amt", "oper_result")
    return (
        sequences.with_previous(
            max_lag,
            *lag_cols,
            where=" and ".join(
                [*result_conditions, *amount_conditions, time_condition]
            ),
        )
        .withColumnsRenamed(
            {
                _lag_column_name("trans_date", max_lag): "first_ts",
                _lag_column_name("amt", max_lag): "first_amt",
            }
        )
        .drop(
            *(
                _lag_column_name(column, offset + 1)
                for column in lag_cols
                for offset in range(max_lag)
            )
        )
        .withColumn("span_seconds", seconds_between("first_ts", "trans_date"))
    )


def _continues_run(offset: int) -> str:
    """Return a SQL predicate: the row at lag `offset` is a reject directly following a reject of a larger amount."""
    current_lag, previous_lag = offset, offset + 1
    return f"""(
        {_lag_column_name("oper_result", current_lag)} = 'REJECT' and {_lag_column_name("oper_result", previous_lag)} = 'REJECT'
        and {_lag_column_name("trans_date", current_lag)} is not null and {_lag_column_name("amt", current_lag)} < {_lag_column_name("amt", previous_lag)}
    ) is true"""


def find_decreasing_reject_runs(transactions: DataFrame) -> DataFrame:
    """Return each run of three or more rejects with decreasing amounts, with the results before and after it.

    The first pass keeps only a run's third and later rows, plus the row after the run. The third row's lag columns
    cover the start of the run, so a running count of third rows numbers the runs regardless of their length.
    """
    current_continues, lag1_continues, lag2_continues = (
        f"({_continues_run(offset)})" for offset in range(3)
    )
    marker_condition = f"{lag1_continues} and ({current_continues} or {lag2_continues})"
    markers = build_card_sequences(transactions).with_previous(
        3, "trans_date", "amt", "oper_result", where=marker_condition
    )
    markers = markers.selectExpr(
        "card_num",
        *OPERATION_ORDER,
        f"not {current_continues} as follows",
        f"not {lag2_continues} as third",
        "trans_date_2 as first_ts",
        "amt_2 as first_amt",
        "oper_result_3 as result_before",
    )
    marker_sequences = KeyedSequences(
        materialize(markers, "run-marks"), ["card_num"], [*OPERATION_ORDER, "follows"]
    )
    return (
        marker_sequences.with_running_count("runs", "third")
        .groupBy("card_num", expr("int(runs) as run_no"))
        .agg(
            expr("count_if(not follows) + 2 as attempts"),
            expr("min(first_ts) filter (where third) as first_ts"),
            expr("max(trans_date) filter (where not follows) as last_ts"),
            expr("max(first_amt) filter (where third) as first_amt"),
            expr("min(amt) filter (where not follows) as last_amt"),
            expr("max(result_before) filter (where third) as result_before"),
            expr("max(oper_result) filter (where follows) as result_after"),
        )
    )


def rank_probed_terminals(transactions: DataFrame) -> DataFrame:
    """Rank terminals by the number of probing matches ending there, including the match rate per transaction."""
    matches = find_probing_matches(transactions, keep=["terminal"])
    match_counts = matches.groupBy("terminal").agg(
        expr("count(*) as matches"), expr("count(distinct card_num) as cards")
    )
    transaction_counts = transactions.groupBy("terminal").agg(
        expr("count(*) as transactions")
    )
    rates = match_counts.join(transaction_counts, "terminal").withColumn(
        "match_rate", expr("matches / transactions")
    )
    return rank_by_counts(rates, "terminal_rank", "matches")
