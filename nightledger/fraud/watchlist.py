"""Roll up successful transactions from cards to clients with potentially invalid documents, for rules 1 and 2.

An account can have very many cards and clients, so the two are never joined directly, to avoid a many-to-many
fan-out. The earliest date on which any document is invalid is propagated from clients to accounts to cards. The few
successful transactions from that date on are then joined in the opposite direction and re-aggregated at each level.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, least, lit, unix_date

from nightledger.fraud.holders import Holders
from nightledger.operators.skew import HotKeys, fits_broadcast, lookup_join

# A null passport expiry date defaults to a far-future sentinel.
PASSPORT_EXPIRY = "coalesce(passport_valid_to, date'2900-01-01')"
# Lower bound for `unix_date` values.
_MIN_DAY = -(2**31)


def _join_summaries(
    summaries: DataFrame, df: DataFrame, dimension: DataFrame, join_key: str
) -> DataFrame:
    """Join `summaries` (few rows per key) to `df` (any number per key), whose size is bounded by `dimension`."""
    if fits_broadcast(dimension):
        return summaries.join(broadcast(df), join_key)
    return lookup_join(df, summaries, join_key, hot=HotKeys(dimension, join_key))


@dataclass(frozen=True)
class Watchlist:
    """The cardholder dimensions to screen.

    Cards and accounts in `watched` have a `since` column: the first day a successful transaction can be a hit.
    """

    stored: Holders
    watched: Holders

    @classmethod
    def of(cls, holders: Holders, blacklist: DataFrame | None) -> "Watchlist":
        """Build a watchlist. If `blacklist` is None, only account expiry is checked."""
        accounts = holders.accounts.withColumn("since", unix_date("valid_to"))
        clients = holders.clients
        if blacklist is not None:
            clients = holders.screened(blacklist).clients
            invalid_since = expr(
                f"min(if(listed, {_MIN_DAY}, unix_date({PASSPORT_EXPIRY}))) as invalid"
            )
            passports = clients.groupBy("client_id").agg(invalid_since)
            hot_keys = HotKeys(holders.accounts, "client_id")
            accounts = lookup_join(
                accounts, passports, "client_id", hot=hot_keys, at_most=holders.clients
            )
            accounts = accounts.withColumn("since", least("since", "invalid")).drop(
                "invalid"
            )
        accounts = accounts.where("since is not null")
        since_by_account = accounts.groupBy("account_num").agg(
            expr("min(since) as since")
        )
        cards = lookup_join(
            holders.cards, since_by_account, "account_num", at_most=holders.accounts
        )
        return cls(holders, Holders(cards, accounts, clients))

    @classmethod
    def of_everyone(cls, holders: Holders, blacklist: DataFrame) -> "Watchlist":
        """Build an unfiltered watchlist that yields the same hits as `of`.

        For a single nightly batch, joining all successful transactions is cheaper than computing the pre-filter.
        """
        cards, accounts = (
            df.withColumn("since", lit(_MIN_DAY))
            for df in (holders.cards, holders.accounts)
        )
        return cls(
            holders, Holders(cards, accounts, holders.screened(blacklist).clients)
        )

    def written(self) -> "Watchlist":
        """Materialize the watchlist once for reuse across streaming micro-batches."""
        return replace(self, watched=self.watched.written())

    def client_days(self, card_days: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
        """Return client rows with the `first_ts` and `last_ts` of their watched successful transactions per `day`.

        Transactions on an expired account get a separate row, whose `valid_to` precedes `first_ts`.
        """
        group_cols = (*scope, "day", "at_midnight")
        watch_filter = "day is null or unix_date(day) >= since"
        ts_aggs = (expr("min(first_ts) as first_ts"), expr("max(last_ts) as last_ts"))
        with_cards = _join_summaries(
            card_days, self.watched.cards, self.stored.cards, "card_num"
        ).where(watch_filter)
        account_days = with_cards.groupBy("account_num", *group_cols).agg(*ts_aggs)
        with_accounts = _join_summaries(
            account_days, self.watched.accounts, self.stored.accounts, "account_num"
        ).where(watch_filter)
        per_client = with_accounts.groupBy(
            "client_id", *group_cols, expr("valid_to < first_ts as account_expired")
        )
        daily_summaries = per_client.agg(*ts_aggs, expr("min(valid_to) as valid_to"))
        return _join_summaries(
            daily_summaries, self.watched.clients, self.stored.clients, "client_id"
        )
