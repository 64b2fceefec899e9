"""Queries that replay a directory of Parquet tables through a streaming job and return its final output table.

Delivery dates are replayed in at most `waves` groups, with a stream restart between groups. Output is published to
`warehouse_dir`, where later calls resume incrementally, or to a temporary warehouse if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from nightledger.fraud.holders import Holders
from nightledger.plans.opening import open_warehouse
from nightledger.schemas import SCHEMAS
from nightledger.sources.tables import Tables
from nightledger.sources.transaction_text import data_lines, filter_well_formed
from nightledger.storage.warehouse import Warehouse
from nightledger.streaming import cards, documents, intake, terminals
from nightledger.streaming.replay import DEFAULT_WAVES, Replay, replay


def _create_replay(
    tables: Tables, table: str, warehouse: Warehouse, stream_name: str
) -> Replay:
    return Replay(tables.read(table), f"{warehouse.uri}/replays/{stream_name}/{table}")


def stream_deduplicate_transactions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    waves: int = DEFAULT_WAVES,
) -> DataFrame:
    """Deduplicate transactions by ID, no matter how late a duplicate arrives."""
    tables, warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    source = _create_replay(
        tables, "fact_transactions", warehouse, intake.UNIQUE_TRANSACTIONS_TABLE
    )
    replay(intake.unique_transactions(source.stream, warehouse), source, waves=waves)
    return warehouse.snapshot().read_as(
        intake.UNIQUE_TRANSACTIONS_TABLE, SCHEMAS["fact_transactions"]
    )


def stream_document_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    waves: int = DEFAULT_WAVES,
) -> DataFrame:
    """Maintain one alert per person and violated rule (1 or 2), with first and last hit timestamps."""
    tables, warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    source = _create_replay(
        tables, "fact_transactions", warehouse, documents.DOCUMENT_ALERTS_TABLE
    )
    job = documents.person_alerts(
        source.stream, Holders.of(tables), tables.read("blacklist_rows"), warehouse
    )
    replay(job, source, waves=waves)
    return warehouse.snapshot().read_as(
        documents.DOCUMENT_ALERTS_TABLE, documents.DOCUMENT_ALERTS_SCHEMA
    )


def stream_two_cities(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    waves: int = DEFAULT_WAVES,
) -> DataFrame:
    """Apply rule 3 across deliveries, evaluating late rows in event-time order."""
    tables, warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    source = _create_replay(
        tables, "fact_transactions", warehouse, cards.TWO_CITIES_TABLE
    )
    replay(
        cards.two_city_alerts(source.stream, tables.read("dim_terminals"), warehouse),
        source,
        waves=waves,
    )
    return warehouse.snapshot().read_as(cards.TWO_CITIES_TABLE, cards.TWO_CITIES_SCHEMA)


def stream_amount_probing(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    waves: int = DEFAULT_WAVES,
) -> DataFrame:
    """Apply rule 4 across deliveries and day boundaries, evaluating late rows in event-time order."""
    tables, warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    source = _create_replay(tables, "fact_transactions", warehouse, cards.PROBING_TABLE)
    replay(cards.probing_alerts(source.stream, warehouse), source, waves=waves)
    return warehouse.snapshot().read_as(cards.PROBING_TABLE, cards.PROBING_SCHEMA)


def stream_card_bursts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    waves: int = DEFAULT_WAVES,
) -> DataFrame:
    """Detect bursts of four or more operations on a card, the pattern underlying amount probing."""
    tables, warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    source = _create_replay(tables, "fact_transactions", warehouse, cards.BURSTS_TABLE)
    replay(cards.card_bursts(source.stream, warehouse), source, waves=waves)
    return warehouse.snapshot().read_as(cards.BURSTS_TABLE, cards.BURSTS_SCHEMA)


def stream_blacklist_matches(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    waves: int = DEFAULT_WAVES,
) -> DataFrame:
    """Match the transaction line stream against the blacklist stream, regardless of arrival order."""
    tables, warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    line_source = _create_replay(
        tables, "transaction_lines", warehouse, documents.MATCHES_TABLE
    )
    blacklist_source = _create_replay(
        tables, "blacklist_rows", warehouse, documents.MATCHES_TABLE
    )
    transactions = filter_well_formed(data_lines(line_source.stream))
    job = documents.blacklist_matches(
        transactions, blacklist_source.stream, Holders.of(tables), warehouse
    )
    replay(job, line_source, blacklist_source, waves=waves)
    return warehouse.snapshot().read_as(
        documents.MATCHES_TABLE, documents.MATCHES_SCHEMA
    )


def stream_terminal_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    waves: int = DEFAULT_WAVES,
) -> DataFrame:
    """Upsert the latest record for each terminal."""
    tables, warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    source = _create_replay(
        tables, "terminal_rows", warehouse, terminals.CURRENT_TERMINALS_TABLE
    )
    replay(terminals.current_terminals(source.stream, warehouse), source, waves=waves)
    return warehouse.snapshot().read_as(
        terminals.CURRENT_TERMINALS_TABLE, terminals.CURRENT_TERMINALS_SCHEMA
    )


def stream_terminal_reject_windows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    waves: int = DEFAULT_WAVES,
) -> DataFrame:
    """Alert on terminals with three or more rejects in a one-hour sliding window."""
    tables, warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    source = _create_replay(
        tables, "fact_transactions", warehouse, terminals.REJECT_WINDOWS_TABLE
    )
    replay(terminals.reject_windows(source.stream, warehouse), source, waves=waves)
    return warehouse.snapshot().read_as(
        terminals.REJECT_WINDOWS_TABLE, terminals.REJECT_WINDOWS_SCHEMA
    )
