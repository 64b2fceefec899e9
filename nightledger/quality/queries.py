"""Data quality audits that read from a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from nightledger.fraud.holders import Holders
from nightledger.operators.frames import union_all
from nightledger.quality import deliveries, stored
from nightledger.schemas import DIMENSIONS, TEXT_LIMITS
from nightledger.sources.tables import ParquetTables
from nightledger.sources.transaction_text import data_lines, filter_well_formed

_FILE_TABLES = (
    "transaction_lines",
    "blacklist_rows",
    "terminal_rows",
    "workbook_files",
)
_BUSINESS_KEYS = {"fact_transactions": "trans_id"} | {
    dimension.table: dimension.key for dimension in DIMENSIONS
}


def delivery_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's files by kind, and list the missing kinds."""
    tables = ParquetTables(spark, data_dir)
    return deliveries.build_inventory(
        union_all(
            tables.read(name).select("file_name", "file_date") for name in _FILE_TABLES
        )
    )


def overlong_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the input values that exceed their warehouse column width."""
    tables = ParquetTables(spark, data_dir)
    return union_all(
        deliveries.find_overlong_values(tables.read(name), name) for name in TEXT_LIMITS
    )


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and null business keys in the warehouse, which cause duplicate or missed fraud findings."""
    tables = ParquetTables(spark, data_dir)
    return union_all(
        stored.find_duplicate_or_null_keys(tables.read(name), name, key)
        for name, key in _BUSINESS_KEYS.items()
    )


def unlinked_transaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions that the fraud rules' joins drop or duplicate."""
    tables = ParquetTables(spark, data_dir)
    return stored.audit_links(
        tables.read("fact_transactions"),
        Holders.of(tables),
        tables.read("dim_terminals"),
    )


def late_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival delay of each delivery's transactions, and how many were resent."""
    return stored.audit_lateness(
        ParquetTables(spark, data_dir).read("fact_transactions")
    )


def resent_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the resent lines in each pending file, which would be loaded as duplicates."""
    return deliveries.repeated_lines(
        ParquetTables(spark, data_dir).read("transaction_lines")
    )


def transaction_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions corrected by a later delivery, whether loaded or pending."""
    tables = ParquetTables(spark, data_dir)
    pending_df = filter_well_formed(data_lines(tables.read("transaction_lines"))).drop(
        "file_name"
    )
    return stored.find_corrections(
        tables.read("fact_transactions").unionByName(pending_df)
    )
