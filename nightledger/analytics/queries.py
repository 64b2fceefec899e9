"""Analytical queries over a folder of Parquet tables.

Queries that persist a table publish it to `warehouse_dir`, or to a temporary warehouse if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from nightledger.analytics import activity, enrichment, estimates, networks
from nightledger.fraud.holders import Holders
from nightledger.plans.fact_loads import with_business_date
from nightledger.sources.tables import ParquetTables
from nightledger.storage.warehouse import Warehouse


def enrich_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish every transaction with its account, holder, terminal and blacklist status."""
    tables = ParquetTables(spark, data_dir)
    enriched = with_business_date(
        enrichment.wide_transactions(tables, tables.read("blacklist_rows"))
    )
    with Warehouse(spark, warehouse_dir).release() as release:
        return release.replace("wide_transactions", enriched, "business_date").drop(
            "business_date"
        )


def card_previous_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lag features from the card's three previous operations, as a basis for new sequence rules."""
    return activity.add_previous_operations(
        ParquetTables(spark, data_dir).read("fact_transactions")
    )


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each card's operations, rejects and spending over trailing 20-minute and one-hour windows."""
    return activity.compute_card_velocity(
        ParquetTables(spark, data_dir).read("fact_transactions")
    )


def daily_city_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction counts and turnover by day, city and operation type."""
    tables = ParquetTables(spark, data_dir)
    return activity.aggregate_city_turnover(
        tables.read("fact_transactions"), tables.read("dim_terminals")
    )


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group client records linked by shared passports or phones into connected components."""
    return networks.find_client_groups(
        ParquetTables(spark, data_dir).read("source_clients")
    )


def blacklist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops from each client to the nearest blacklisted client via shared passports or phones."""
    tables = ParquetTables(spark, data_dir)
    return networks.compute_blacklist_distances(
        tables.read("source_clients"), tables.read("blacklist_rows")
    )


def terminal_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score terminals and cards by graph proximity to the cards of blacklisted clients."""
    tables = ParquetTables(spark, data_dir)
    transactions = tables.read("fact_transactions")
    blacklist = tables.read("blacklist_rows")
    return networks.propagate_risk(transactions, Holders.of(tables), blacklist)


def approx_active_cards(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the card sketch partitions for the input file dates, then estimate active cards from all partitions."""
    sketches = estimates.build_daily_card_sketches(
        ParquetTables(spark, data_dir).read("fact_transactions")
    )
    with Warehouse(spark, warehouse_dir).release() as release:
        release.replace_partitions("card_sketches", sketches, "file_date")
        return estimates.active_cards(release.read("card_sketches"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the amount per operation type and result."""
    return estimates.amount_quantiles(
        ParquetTables(spark, data_dir).read("fact_transactions")
    )


def approx_frequent_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cards and terminals that account for at least 0.1% of all rejects."""
    return estimates.frequent_rejects(
        ParquetTables(spark, data_dir).read("fact_transactions")
    )
