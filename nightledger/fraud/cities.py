"""Rule 3: a card is used successfully in two cities within an hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lead

from nightledger.fraud.documents import successes
from nightledger.operators.frames import first_per_key, max_per_key
from nightledger.operators.sequences import SliceBoundaries, KeyedSequences
from nightledger.operators.skew import HotKeys, Sample, lookup_join

# SQL predicate suffixes for a gap in seconds. The report checks only the hour component, so 24.5 hours also matches.
HOUR_PART_IS_ZERO = "% 86400 < 3600"
UNDER_ONE_HOUR = "< 3600"

LOCATION_EVENT_ORDER = ("trans_date", "trans_id", "city")


def _select_operations(transactions: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    # Rows with a null timestamp sort last and have no gap, so they can neither match nor prevent a match.
    timestamped = successes(transactions).where("trans_date is not null")
    return timestamped.selectExpr(
        *scope, "card_num", "trans_id", "trans_date", "terminal"
    )


def sightings(
    transactions: DataFrame,
    terminals: DataFrame,
    scope: Sequence[str] = (),
    sample: Sample | None = None,
) -> DataFrame:
    """Return location events: one row per successful transaction at a known terminal and `city` of that terminal.

    Any `scope` columns present in `terminals` are added to the join key. Terminal-city pairs are deduplicated,
    since duplicates would only add identical adjacent rows and not affect the rule's matches. If given,
    `sample` is used for hot key detection instead of resampling the transactions.
    """
    keys = [name for name in scope if name in terminals.columns]
    cities = terminals.selectExpr(
        *keys, "terminal_id as terminal", "terminal_city as city"
    ).distinct()
    hot_terminals = HotKeys(sample or transactions, "terminal")
    return lookup_join(
        _select_operations(transactions, scope),
        cities,
        ["terminal", *keys],
        hot=hot_terminals,
    ).drop("terminal")


def locate_transactions_as_of(
    transactions: DataFrame, terminal_snapshots: DataFrame
) -> DataFrame:
    """Join each successful transaction to its terminal's `city` in the latest snapshot as of the transaction date."""
    snapshots = terminal_snapshots.where("terminal_id is not null").withColumnsRenamed(
        {"terminal_id": "terminal", "terminal_city": "city"}
    )
    daily_cities = max_per_key(
        snapshots, ["terminal", "file_date"], ["file_name", "row_no", "city"]
    )
    # Each terminal now has one row per snapshot. Keep only its first row and city changes for the join.
    window = Window.partitionBy("terminal").orderBy("file_date")
    is_unchanged = lag("file_date").over(window).isNotNull() & lag("city").over(
        window
    ).eqNullSafe(col("city"))
    city_intervals = (
        daily_cities.withColumn("stayed", is_unchanged)
        .where("not stayed")
        .select(
            "terminal",
            "city",
            expr("file_date as since"),
            lead("file_date").over(window).alias("until"),
        )
    )
    joined = lookup_join(_select_operations(transactions), city_intervals, "terminal")
    matched = joined.where(
        "since <= trans_date and (until is null or trans_date < until)"
    )
    return matched.drop("terminal", "since", "until")


def find_city_changes(
    events: DataFrame,
    scope: Sequence[str] = (),
    hot_cards: SliceBoundaries | None = None,
    gap: str = HOUR_PART_IS_ZERO,
) -> DataFrame:
    """Return location events whose city differs from the card's previous one and whose `gap_seconds` satisfies `gap`.

    With the default predicate, these are the rule 3 matches.
    """
    sequences = KeyedSequences(
        events, ["card_num", *scope], LOCATION_EVENT_ORDER, hot_cards
    )
    seconds_expr = "cast(trans_date - trans_date_1 as bigint)"
    changes = sequences.with_previous(
        1, "city", "trans_date", where=f"city != city_1 and {seconds_expr} {gap}"
    )
    change_exprs = (
        "city_1 as from_city",
        "city as to_city",
        f"{seconds_expr} as gap_seconds",
    )
    return changes.selectExpr(
        *scope, "card_num", "trans_id", "trans_date", *change_exprs
    )


def find_first_city_changes_within_hour(
    events: DataFrame, hot_cards: SliceBoundaries | None = None
) -> DataFrame:
    """Return each card's first city change with a total elapsed time under one hour."""
    changes = find_city_changes(events, hot_cards=hot_cards, gap=UNDER_ONE_HOUR)
    return first_per_key(
        changes,
        ["card_num"],
        ["trans_date", "trans_id", "to_city", "from_city", "gap_seconds"],
    )


def count_changes_by_city_pair(changes: DataFrame) -> DataFrame:
    """Count city changes by origin and destination, including how many had a total elapsed time under one hour."""
    return changes.groupBy("from_city", "to_city").agg(
        expr("count(*) as jumps"),
        expr("count(distinct card_num) as cards"),
        expr(f"count_if(gap_seconds {UNDER_ONE_HOUR}) as within_hour"),
        expr("min(gap_seconds) as min_gap_seconds"),
    )
