"""Resolve cardholders by joining the card, account and client dimensions."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit

from nightledger.functions.text import full_name
from nightledger.operators.skew import lookup_join
from nightledger.session import run_concurrently
from nightledger.sources.tables import Tables
from nightledger.storage.scratch import materialize

# The report identifies a person by these columns, not by client id.
PERSON_COLUMNS = ("passport", "fio", "phone")
LINK_COLUMNS = (
    "card_num",
    "account_num",
    "valid_to",
    "client_id",
    "passport",
    "passport_valid_to",
    "fio",
    "phone",
)


def deduplicate_blacklist(blacklist: DataFrame) -> DataFrame:
    """Return one row per blacklisted `passport`, with its earliest `entry_dt` across all source files."""
    entries = blacklist.where("passport_num is not null").withColumnRenamed(
        "passport_num", "passport"
    )
    return entries.groupBy("passport").agg(expr("min(entry_dt) as entry_dt"))


@dataclass(frozen=True)
class Holders:
    """The card, account and client dimensions. A link is one row of the join of all three."""

    cards: DataFrame
    accounts: DataFrame
    clients: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> "Holders":
        clients = tables.read("dim_clients").withColumn("fio", full_name())
        return cls(
            tables.read("dim_cards").selectExpr("card_num", "account_num"),
            tables.read("dim_accounts").selectExpr(
                "account_num", "valid_to", "client as client_id"
            ),
            clients.selectExpr(
                "client_id",
                "passport_num as passport",
                "passport_valid_to",
                "fio",
                "phone",
            ),
        )

    def distinct(self) -> "Holders":
        """Deduplicate each dimension, for queries that must count each link only once."""
        return Holders(
            self.cards.distinct(), self.accounts.distinct(), self.clients.distinct()
        )

    def written(self) -> "Holders":
        """Materialize the dimensions once for reuse across runs or batches."""
        write_tasks = (
            partial(materialize, df, "holders")
            for df in (self.cards, self.accounts, self.clients)
        )
        return Holders(*run_concurrently(self.cards.sparkSession, *write_tasks))

    def screened(self, blacklist: DataFrame) -> "Holders":
        """Add a `listed` flag and the blacklist `entry_dt` to the client dimension."""
        entries = deduplicate_blacklist(blacklist).withColumn("listed", lit(True))
        return replace(
            self,
            clients=lookup_join(self.clients, entries, "passport", "left").fillna(
                {"listed": False}
            ),
        )

    def cards_of(self, clients: DataFrame) -> DataFrame:
        """Return the distinct `card_num` values of the given clients, using semi joins to avoid fan-out."""
        accounts = lookup_join(
            self.accounts,
            clients.select("client_id").distinct(),
            "client_id",
            "left_semi",
        )
        cards = lookup_join(
            self.cards,
            accounts.select("account_num").distinct(),
            "account_num",
            "left_semi",
        )
        return cards.select("card_num").distinct()

    def bundled(self) -> tuple[DataFrame, "Holders"]:
        """Return a `card_num` to `bundle` mapping, and the holders keyed by bundle instead of card.

        A bundle groups cards with the same set of accounts and is identified by a 128-bit hash of that set. Its cards
        share the same clients, so they can be pre-aggregated without double-counting a card for any client.
        """
        cards = materialize(self.cards.dropna().distinct(), "cards")
        bundle_hash = array(
            *(expr(f"bit_xor(xxhash64({seed}, account_num))") for seed in range(2))
        )
        card_bundles = materialize(
            cards.groupBy("card_num").agg(bundle_hash.alias("bundle")), "bundles"
        )
        bundle_accounts = (
            lookup_join(cards, card_bundles, "card_num")
            .select("bundle", "account_num")
            .distinct()
        )
        return card_bundles, replace(self, cards=bundle_accounts)

    def links(self) -> DataFrame:
        """Return one row per link. Cards without an account or client are dropped, and duplicate keys fan out."""
        return self._follow(self.cards)

    def links_of(self, clients: DataFrame) -> DataFrame:
        """Join only the given clients to their accounts and cards."""
        return clients.join(self.accounts, "client_id").join(self.cards, "account_num")

    def attach(self, hits: DataFrame) -> DataFrame:
        """Return one row per hit and link of its `card_num`. Links are computed only for cards with hits."""
        return self._follow(hits.join(self.cards, "card_num"))

    def _follow(self, cards: DataFrame) -> DataFrame:
        # Either side of these joins can have a hot key. Both sides get a new shuffle, so adaptive query
        # execution (AQE) can split skewed partitions on either one.
        return cards.join(self.accounts, "account_num").join(self.clients, "client_id")
