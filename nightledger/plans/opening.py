"""Warehouse initialization for jobs that read a directory of Parquet tables."""

from datetime import datetime

from pyspark.sql import SparkSession

from nightledger.schemas import SCHEMAS
from nightledger.sources.tables import ParquetTables
from nightledger.storage.warehouse import Warehouse

# Each run uses a single caller-supplied timestamp instead of the system clock, so reruns are deterministic.
DEFAULT_RUN_TIME = datetime(2024, 4, 4)


def open_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, *seed_tables: str
) -> tuple[ParquetTables, Warehouse]:
    """Return the input tables and the warehouse, registering missing `seed_tables` from `data_dir` without copying."""
    tables = ParquetTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    snapshot = warehouse.snapshot()
    if missing_tables := [table for table in seed_tables if table not in snapshot]:
        with warehouse.release() as release:
            for table in missing_tables:
                partition_by = "file_date" if table == "fact_transactions" else None
                release.adopt(table, tables.path(table), SCHEMAS[table], partition_by)
    return tables, warehouse
