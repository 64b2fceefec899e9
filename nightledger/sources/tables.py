"""Parquet and JDBC readers for named tables with declared schemas."""

from bisect import bisect_right
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from itertools import accumulate, pairwise
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.types import StructType

from nightledger.schemas import SCHEMAS


class Tables(Protocol):
    """Interface for reading tables by name, such as from a Parquet folder, database or warehouse snapshot."""

    def read(self, table: str) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetTables:
    """Reader for a folder with one `<table>.parquet` file or dataset per table."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))


@dataclass(frozen=True)
class JdbcTables:
    """Parallel JDBC reader for the source database, partitioned into `create_dt` ranges with similar row counts.

    `names` maps `source_clients`, `source_accounts` and `source_cards` to their database table names.
    `options` are Spark's JDBC options, such as `url`, `user` and `password`.
    """

    spark: SparkSession
    names: Mapping[str, str]
    options: Mapping[str, str] = field(repr=False)
    connections: int = 16

    def read(self, table: str) -> DataFrame:
        db_table = self.names[table]
        aggregates = (
            "min(create_dt) as oldest, max(create_dt) as newest, count(*) as created"
        )
        query = f"select {aggregates} from {db_table} where create_dt is not null group by cast(create_dt as date)"
        daily_stats = sorted(self._reader().option("query", query).load().collect())
        predicates = (
            self._ranges(daily_stats) if daily_stats and self.connections > 1 else None
        )
        return (
            self._reader()
            .jdbc(self.options["url"], db_table, predicates=predicates)
            .to(StructType.fromDDL(SCHEMAS[table]))
        )

    def _quantiles(self, daily_stats: list[Row]) -> Iterator[datetime]:
        """Yield timestamps that split rows evenly across connections, assuming a uniform distribution within a day."""
        cumulative_counts = [
            0,
            *accumulate(int(row_count) for _, _, row_count in daily_stats),
        ]
        for rank in (
            cumulative_counts[-1] * n / self.connections
            for n in range(1, self.connections)
        ):
            day_index = bisect_right(cumulative_counts, rank) - 1
            min_ts, max_ts, row_count = daily_stats[day_index]
            yield min_ts + (max_ts - min_ts) * (
                (rank - cumulative_counts[day_index]) / int(row_count)
            )

    def _ranges(self, daily_stats: list[Row]) -> list[str]:
        """Build disjoint predicates covering all rows, since `partitionColumn` doesn't support TIMESTAMP_NTZ."""
        bounds = [f"{{ts '{timestamp}'}}" for timestamp in self._quantiles(daily_stats)]
        inner_ranges = [
            f"create_dt >= {start} and create_dt < {end}"
            for start, end in pairwise(bounds)
        ]
        return [
            f"create_dt is null or create_dt < {bounds[0]}",
            *inner_ranges,
            f"create_dt >= {bounds[-1]}",
        ]

    def _reader(self) -> DataFrameReader:
        defaults = {"preferTimestampNTZ": "true", "fetchsize": "10000"}
        return self.spark.read.format("jdbc").options(**defaults | dict(self.options))
