"""Streaming alerts for rules 1 and 2. These rules are order-independent, so late rows are always accepted."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from nightledger.fraud.documents import (
    card_days,
    document_alerts,
    merge_alerts,
    successes,
)
from nightledger.fraud.holders import Holders
from nightledger.fraud.watchlist import Watchlist
from nightledger.operators.skew import lookup_join
from nightledger.session import run_concurrently
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Release, Snapshot, Warehouse
from nightledger.streaming.job import StreamJob

DOCUMENT_ALERTS_TABLE = "document_alerts"
DOCUMENT_ALERTS_SCHEMA = "event_type string, passport string, fio string, phone string, first_ts timestamp_ntz, last_ts timestamp_ntz"
MATCHES_TABLE = "blacklist_matches"
MATCHES_SCHEMA = "passport string, client_id string, card_num string, trans_id string, trans_date timestamp_ntz, detected_on date"
_BLACKLISTED_CARDS_TABLE = "blacklist_matches_cards"
_LINK_COLUMNS = ("passport", "client_id", "card_num")
SUCCESSES_TABLE = "blacklist_matches_successes"
_CARD_BUCKET = "pmod(hash(card_num), 32) as bucket"
# Maximum number of cards to push down to a scan as an IN filter.
_MAX_FILTER_CARDS = 1000


def person_alerts(
    transactions: DataFrame,
    holders: Holders,
    blacklist: DataFrame,
    warehouse: Warehouse,
) -> StreamJob:
    """Maintain one alert per person and rule, with first and last hit timestamps. `holders` is read only once."""
    watchlist = Watchlist.of(holders, blacklist).written()

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        alerts = document_alerts(watchlist.client_days(batch_df))
        release.replace(
            DOCUMENT_ALERTS_TABLE,
            merge_alerts(release.read_with(DOCUMENT_ALERTS_TABLE, alerts)),
        )

    return StreamJob(
        DOCUMENT_ALERTS_TABLE, transactions, warehouse, process_batch, prepare=card_days
    )


def _update_blacklisted_cards(
    release: Release, blacklist: DataFrame, holders: Holders
) -> DataFrame:
    """Upsert blacklisted passports' card links, keeping the earliest `listed_on`. `moved` flags new or changed rows."""
    first_listed = blacklist.groupBy("passport").agg(
        expr("min(file_date) as listed_on")
    )
    links = holders.links_of(lookup_join(holders.clients, first_listed, "passport"))
    cards = links.selectExpr(*_LINK_COLUMNS, "listed_on", "true as moved")
    if _BLACKLISTED_CARDS_TABLE in release:
        cards = cards.unionByName(
            release.read(_BLACKLISTED_CARDS_TABLE).withColumn("moved", lit(False))
        )
    earliest = cards.groupBy(*_LINK_COLUMNS).agg(
        expr("min(struct(listed_on, moved)) as earliest")
    )
    return release.replace(
        _BLACKLISTED_CARDS_TABLE, earliest.select(*_LINK_COLUMNS, "earliest.*")
    )


def _earliest_detections(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*matches.drop("detected_on").columns).agg(
        expr("min(detected_on) as detected_on")
    )


def read_stored_successes(snapshot: Snapshot, cards: DataFrame) -> DataFrame:
    """Return a superset of these cards' successful transactions, scanning only their buckets (sorted by card)."""
    buckets = [
        bucket for (bucket,) in cards.selectExpr(_CARD_BUCKET).distinct().collect()
    ]
    card_nums = [
        card
        for (card,) in cards.select("card_num").distinct().take(_MAX_FILTER_CARDS + 1)
    ]
    stored_df = snapshot.read(SUCCESSES_TABLE, buckets).drop("bucket")
    return (
        stored_df.where(col("card_num").isin(card_nums))
        if len(card_nums) <= _MAX_FILTER_CARDS
        else stored_df
    )


def blacklist_matches(
    transactions: DataFrame,
    blacklist_rows: DataFrame,
    holders: Holders,
    warehouse: Warehouse,
) -> StreamJob:
    """Alert on every successful transaction by a client with a blacklisted passport, regardless of arrival order.

    A passport may be blacklisted arbitrarily long after a transaction, so a stream-stream join would need unbounded
    state and would hold each passport's rows in a single task. Instead, successful transactions are stored in a
    table and looked up when a client is newly blacklisted.
    """
    holders = holders.distinct().written()
    operations = successes(transactions).select(
        "card_num", "trans_id", "trans_date", "file_date"
    )
    blacklist = blacklist_rows.selectExpr(
        "passport_num as passport", "file_date"
    ).where("passport is not null")

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        new_operations = batch_df.where("passport is null").drop("passport")
        listed_cards = _update_blacklisted_cards(
            release, batch_df.where("passport is not null"), holders
        )
        matches, newly_listed = lookup_join(
            new_operations, listed_cards, "card_num"
        ), listed_cards.where("moved")
        if SUCCESSES_TABLE in release and not newly_listed.isEmpty():
            matches = matches.unionByName(
                lookup_join(
                    read_stored_successes(release, newly_listed),
                    newly_listed,
                    "card_num",
                )
            )
        date_exprs = (
            "greatest(file_date, listed_on) as detected_on",
            "cast(trans_date as date) as business_date",
        )
        matches = materialize(
            matches.selectExpr(*_LINK_COLUMNS, "trans_id", "trans_date", *date_exprs),
            "matches",
        )
        bucketed_df = new_operations.selectExpr("*", _CARD_BUCKET)
        run_concurrently(
            release.spark,
            lambda: release.upsert(
                MATCHES_TABLE, matches, "business_date", _earliest_detections
            ),
            lambda: release.append(
                SUCCESSES_TABLE, bucketed_df, "bucket", sorted_by=["card_num"]
            ),
        )

    return StreamJob(
        MATCHES_TABLE,
        operations.unionByName(blacklist, allowMissingColumns=True),
        warehouse,
        process_batch,
    )
