"""Atomic commits across multiple Parquet tables.

A run only writes to new directories. They become visible when the run commits the next numbered manifest,
a small JSON file that lists the directories of every table. A run that fails before the commit has no
visible effect, and readers stay on the snapshot they started with.

    ROOT/_releases/00000007.json
    ROOT/rep_fraud/write=w3f9c.../report_dt=2024-04-04/part-....parquet
"""

import json
from collections import ChainMap
from collections.abc import Callable, Iterable, Iterator, MutableMapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nightledger.errors import ConcurrentPublishError
from nightledger.storage.folders import Folder, escape_glob
from nightledger.storage.scratch import parquet_writer, scratch_path

# Spark's partition directory name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partitioning and data locations: managed `folders` and an optional external `adopted` path."""

    schema: dict
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    adopted: str | None = None


@dataclass(frozen=True)
class _TableChange:
    """New directories that replace the `dropped` partitions, or the whole table if `dropped` is None."""

    table: str
    written: TableLayout
    dropped: frozenset[str] | None = None

    def apply(self, tables: dict[str, TableLayout]) -> None:
        existing = tables.get(self.table)
        if existing is None or self.dropped is None:
            tables[self.table] = self.written
        else:
            retained_folders = [
                folder
                for folder in existing.folders
                if partition_of(folder) not in self.dropped
            ]
            tables[self.table] = replace(
                existing, folders=retained_folders + self.written.folders
            )


def _manifest_name(number: int) -> str:
    return f"_releases/{number:08d}.json"


def partition_of(folder: str) -> str:
    """Return the partition value of a `TableLayout` folder as a string."""
    return folder.rpartition("=")[2]


def _partition_names(values: Iterable) -> frozenset[str]:
    return frozenset(
        _NULL_PARTITION if value is None else str(value) for value in values
    )


class Snapshot:
    """A consistent view of all tables as of one release. `notes` holds the metadata committed with them.

    Partitions are identified by value: dates, numbers, simple strings or None.
    """

    def __init__(self, spark: SparkSession, root: Folder, number: int):
        self.spark = spark
        self.number = number
        self._root = root
        manifest = json.loads(root.read_text(_manifest_name(number))) if number else {}
        self._tables = {
            name: TableLayout(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        self.notes: MutableMapping[str, str | int] = manifest.get("notes", {})

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def tables(self) -> list[str]:
        return sorted(self._tables)

    def layout(self, table: str) -> TableLayout:
        if table not in self:
            raise KeyError(f"{self._root.uri} has no published table {table}")
        return self._tables[table]

    def read(self, table: str, partitions: Iterable | None = None) -> DataFrame:
        """Read a table, or only the given partitions. Other partitions are pruned before file listing."""
        layout = self.layout(table)
        if partitions is not None:
            selected = _partition_names(partitions)
            self.require_layout(table, layout.partition_by)
            layout = replace(
                layout,
                folders=[
                    name for name in layout.folders if partition_of(name) in selected
                ],
            )
        return self._scan(table, layout)

    def read_as(self, table: str, schema: str) -> DataFrame:
        """Read a table with the given DDL schema, or return an empty DataFrame if it doesn't exist yet."""
        struct = StructType.fromDDL(schema)
        return (
            self.read(table).to(struct)
            if table in self
            else self._scan(table, TableLayout(struct.jsonValue()))
        )

    def read_with(
        self, table: str, df: DataFrame, partitions: Iterable | None = None
    ) -> DataFrame:
        """Union `df` with the matching columns of the table, if it exists."""
        return (
            self.read(table, partitions).selectExpr(df.columns).unionByName(df)
            if table in self
            else df
        )

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table)

    def require_layout(self, table: str, partition_by: str | None) -> None:
        """Raise `ValueError` if the table exists but is not fully partitioned by `partition_by`."""
        layout = self._tables.get(table)
        if layout and (
            partition_by is None
            or layout.partition_by != partition_by
            or layout.adopted
        ):
            raise ValueError(
                f"{table} is not laid out by {partition_by or 'any column'}"
            )

    def _scan(self, table: str, layout: TableLayout) -> DataFrame:
        schema = StructType.fromJson(layout.schema)
        if layout.adopted:
            external = self.spark.read.schema(schema).parquet(layout.adopted)
            return (
                external.unionByName(self._scan(table, replace(layout, adopted=None)))
                if layout.folders
                else external
            )
        if not layout.folders:
            return self.spark.range(0).select().to(schema.toNullable()).limit(0)
        base = f"{self._root.uri}/{table}"
        reader = self.spark.read.schema(schema).option("basePath", base)
        return reader.parquet(
            *(escape_glob(f"{base}/{folder}") for folder in layout.folders)
        ).selectExpr(schema.names)


class Release(Snapshot):
    """A pending warehouse version. It reads its own writes, which others see only once it is published.

    Write methods that return a DataFrame return the written rows, read back from storage. Different tables
    may be written concurrently from separate threads.
    """

    def __init__(self, spark: SparkSession, root: Folder, number: int):
        super().__init__(spark, root, number)
        self._base_tables = dict(self._tables)
        self._own_notes = {}
        self.notes = ChainMap(self._own_notes, self.notes)
        self._changes: list[_TableChange] = []

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the whole table with `df`."""
        return self._apply_and_read(
            _TableChange(table, self._write(table, df, partition_by))
        )

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        instead_of: Iterable = (),
        sorted_by: Sequence[str] = (),
    ) -> DataFrame:
        """Drop the `instead_of` partitions from the table and append `df`, without modifying existing files.

        An existing table keeps its schema and partitioning. Missing columns or different partitioning raise an error.
        """
        dropped = _partition_names(instead_of)
        if dropped:
            self.require_layout(table, partition_by)
        written = self._write_like_stored(table, df, partition_by, sorted_by)
        return self._apply_and_read(_TableChange(table, written, dropped))

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: str, even_if_empty: Iterable = ()
    ) -> DataFrame:
        """Overwrite only the partitions present in `df` or listed in `even_if_empty`."""
        self.require_layout(table, partition_by)
        written = self._write_like_stored(table, df, partition_by)
        dropped = _partition_names(
            [*map(partition_of, written.folders), *even_if_empty]
        )
        return self._apply_and_read(_TableChange(table, written, dropped))

    def upsert(
        self,
        table: str,
        df: DataFrame,
        partition_by: str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite only the partitions present in `df`, applying `merge` to their existing and new rows."""
        partitions = (
            [value for (value,) in df.select(partition_by).distinct().collect()]
            if table in self
            else []
        )
        self.replace_partitions(
            table,
            merge(self.read_with(table, df, partitions)),
            partition_by,
            partitions,
        )

    def adopt(
        self, table: str, path: str, schema: str, partition_by: str | None = None
    ) -> None:
        """Register external Parquet data as a table without moving it. `partition_by` applies to later appends."""
        layout = TableLayout(
            StructType.fromDDL(schema).jsonValue(),
            partition_by,
            adopted=Folder(self.spark, path).uri,
        )
        self._apply(_TableChange(table, layout))

    def share(self, table: str, source: Snapshot) -> None:
        """Replace a table with its version from another release of this warehouse, without copying data."""
        self._apply(_TableChange(table, source.layout(table)))

    def _apply(self, change: _TableChange) -> None:
        self._changes.append(change)
        change.apply(self._tables)

    def _apply_and_read(self, change: _TableChange) -> DataFrame:
        self._apply(change)
        return self._scan(change.table, change.written)

    def manifest_after(self, latest: Snapshot, overrule: bool) -> str:
        """Build the manifest by applying this release's changes to `latest`, which may be newer than its base."""
        tables = dict(latest._tables)
        for change in self._changes:
            if not overrule and latest._tables.get(
                change.table
            ) != self._base_tables.get(change.table):
                raise ConcurrentPublishError(
                    f"another run has changed {change.table} in {self._root.uri}"
                )
            change.apply(tables)
        notes = {**latest.notes, **self._own_notes}
        return json.dumps(
            {
                "tables": {name: asdict(layout) for name, layout in tables.items()},
                "notes": notes,
            }
        )

    def _write_like_stored(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None,
        sorted_by: Sequence[str] = (),
    ) -> TableLayout:
        if existing := self._tables.get(table):
            schema = StructType.fromJson(existing.schema)
            if partition_by not in (None, existing.partition_by):
                raise ValueError(f"{table} is not laid out by {partition_by}")
            if missing_columns := set(schema.names).difference(df.columns):
                raise ValueError(
                    f"the rows for {table} lack {', '.join(sorted(missing_columns))}"
                )
            df = df.to(schema.toNullable())
            partition_by = existing.partition_by
        return self._write(table, df, partition_by, sorted_by)

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None,
        sorted_by: Sequence[str] = (),
    ) -> TableLayout:
        folder = f"write=w{uuid4().hex}"
        output_path = f"{self._root.uri}/{table}/{folder}"
        if partition_by is None:
            parquet_writer(df).save(output_path)
            return TableLayout(df.schema.jsonValue(), None, [folder])
        # Rebalance to write one file per small partition and split large partitions across tasks.
        rebalanced_df = df.hint("rebalance", partition_by).sortWithinPartitions(
            partition_by, *sorted_by
        )
        parquet_writer(rebalanced_df).partitionBy(partition_by).save(output_path)
        names = sorted(
            name
            for name in self._root.names(f"{table}/{folder}")
            if name.startswith(f"{partition_by}=")
        )
        return TableLayout(
            df.schema.jsonValue(), partition_by, [f"{folder}/{name}" for name in names]
        )


class Warehouse:
    """A directory of published tables. `root` defaults to a temporary path in the shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._root = Folder(spark, root or scratch_path(spark, "warehouse"))
        self._latest = 0

    @property
    def uri(self) -> str:
        return self._root.uri

    def snapshot(self, number: int | None = None) -> Snapshot:
        """Return release `number`, or the latest. Read related tables from the same snapshot for consistency."""
        return Snapshot(
            self.spark, self._root, self._latest_number() if number is None else number
        )

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Yield a release and publish it if the block exits without an exception."""
        release = self.draft()
        yield release
        self.publish(release)

    def draft(self) -> Release:
        """Create a release that remains uncommitted until it is passed to `publish`."""
        return Release(self.spark, self._root, self._latest_number())

    def publish(self, release: Release, overrule: bool = False) -> None:
        """Commit all writes of a release atomically.

        Raises `ConcurrentPublishError` if another run has changed any of the same tables since the release
        was created. `overrule` skips this conflict check, and is safe only if the release read no existing data.
        """
        while True:
            latest = self.snapshot()
            if self._root.create_once(
                _manifest_name(latest.number + 1),
                release.manifest_after(latest, overrule),
            ):
                self._latest = latest.number + 1
                return

    def _latest_number(self) -> int:
        """Find the latest release number. Numbers are contiguous, so exponential search avoids a full listing."""
        latest, step = self._latest, 1
        while step:
            if self._root.exists(_manifest_name(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        self._latest = latest
        return latest
