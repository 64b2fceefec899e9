"""Build a denormalised transaction table that analysts can query without joins."""

from pyspark.sql import DataFrame

from nightledger.fraud.holders import deduplicate_blacklist
from nightledger.functions.text import full_name
from nightledger.operators.frames import max_per_key
from nightledger.operators.skew import HotKeys, lookup_join
from nightledger.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    TERMINALS,
    TRANSACTION_COLUMNS,
    Dimension,
)
from nightledger.sources.tables import Tables
from nightledger.storage.scratch import materialize


def _read_deduplicated_dimension(tables: Tables, dimension: Dimension) -> DataFrame:
    return max_per_key(
        tables.read(dimension.table), [dimension.key], dimension.attributes
    )


def _build_card_holder_lookup(tables: Tables, blacklist: DataFrame) -> DataFrame:
    cards = _read_deduplicated_dimension(tables, CARDS)
    accounts = _read_deduplicated_dimension(tables, ACCOUNTS).select(
        "account_num", "client"
    )
    clients = _read_deduplicated_dimension(tables, CLIENTS).withColumn(
        "fio", full_name()
    )
    clients = clients.selectExpr(
        "client_id as client", "client_id", "passport_num", "fio"
    )
    flags = deduplicate_blacklist(blacklist).selectExpr(
        "passport as passport_num", "true as blacklisted"
    )
    clients = lookup_join(
        clients,
        flags,
        "passport_num",
        "left",
        HotKeys(tables.read(CLIENTS.table), "passport_num"),
    )
    accounts = lookup_join(
        accounts,
        clients,
        "client",
        "left",
        HotKeys(tables.read(ACCOUNTS.table), "client"),
    )
    cards = lookup_join(
        cards,
        accounts,
        "account_num",
        "left",
        HotKeys(tables.read(CARDS.table), "account_num"),
    )
    return materialize(cards.drop("client"), "card-holders")


def wide_transactions(tables: Tables, blacklist: DataFrame) -> DataFrame:
    """Return each transaction exactly once, enriched with account, holder and terminal details where available.

    Dimensions are deduplicated by keeping the maximum row per key. Cards, accounts, clients and the blacklist
    are joined first, so the transactions go through two joins rather than five.
    """
    transactions = tables.read("fact_transactions").select(*TRANSACTION_COLUMNS)
    terminals = _read_deduplicated_dimension(tables, TERMINALS)
    terminals = terminals.selectExpr(
        "terminal_id as terminal", "terminal_type", "terminal_city"
    )
    with_terminals = lookup_join(transactions, terminals, "terminal", "left")
    holders = _build_card_holder_lookup(tables, blacklist)
    enriched = lookup_join(
        with_terminals, holders, "card_num", "left", HotKeys(transactions, "card_num")
    )
    return enriched.selectExpr(
        *TRANSACTION_COLUMNS,
        "account_num",
        "client_id",
        "passport_num as passport",
        "fio",
        "terminal_type",
        "terminal_city",
        "blacklisted is true as blacklisted",
    )
