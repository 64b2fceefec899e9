"""Load dimension tables through their staging tables."""

from dataclasses import replace
from datetime import datetime
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nightledger.fraud.holders import Holders
from nightledger.functions.clock import timestamp_literal
from nightledger.operators.frames import create_small_df
from nightledger.operators.merge import (
    with_insert_audit_times,
    distinct_keys,
    mark_missing,
    filter_new_keys,
)
from nightledger.operators.skew import lookup_join
from nightledger.schemas import (
    AUDIT_COLUMNS,
    CARDS,
    SCHEMAS,
    SOURCE_DIMENSIONS,
    TERMINALS,
    Dimension,
)
from nightledger.session import run_concurrently
from nightledger.sources.source_system import extract
from nightledger.sources.tables import Tables
from nightledger.storage.warehouse import Release, Warehouse


def stage_source(release: Release, source: Tables, dimension: Dimension) -> DataFrame:
    """Overwrite a dimension's staging table with a full extract, so the source is read only once."""
    return release.replace(dimension.staging, extract(source, dimension))


def with_null_audit_times(terminals: DataFrame) -> DataFrame:
    """Add null audit columns to terminal rows, since the source workbooks don't provide them."""
    return terminals.withColumns(
        {name: timestamp_literal(None) for name in AUDIT_COLUMNS}
    )


def prepare_inserts(
    staged: DataFrame, dimension: Dimension, run_time: datetime
) -> DataFrame:
    """Prepare staged rows for insertion. Only cards require a `create_dt`, which defaults to `run_time`."""
    return with_insert_audit_times(staged, run_time if dimension == CARDS else None)


def reload_source_dimensions(
    release: Release, source: Tables, run_time: datetime
) -> None:
    """Fully reload the client, account and card dimensions from the source."""

    def reload(dimension: Dimension) -> None:
        release.replace(
            dimension.table,
            prepare_inserts(
                stage_source(release, source, dimension), dimension, run_time
            ),
        )

    run_concurrently(
        release.spark, *(partial(reload, dimension) for dimension in SOURCE_DIMENSIONS)
    )


class SharedExtract:
    """A variant of `reload_source_dimensions` for the runs of a backfill. Only the first run queries the source.

    The runs share the extracted tables and `Holders`. Only cards whose `create_dt` defaults to the run time
    are written per run.
    """

    def __init__(self, source: Tables, warehouse: Warehouse):
        self._source = source
        self._shared = warehouse.draft()
        self._holders: Holders | None = None
        self._turn = Lock()

    def _extract(self, dimension: Dimension) -> None:
        staged = stage_source(self._shared, self._source, dimension)
        shared_rows = (
            staged.where("create_dt is not null") if dimension == CARDS else staged
        )
        self._shared.replace(dimension.table, with_insert_audit_times(shared_rows))

    def reload(self, release: Release, run_time: datetime) -> Holders:
        with self._turn:
            if not self._holders:
                run_concurrently(
                    release.spark,
                    *(
                        partial(self._extract, dimension)
                        for dimension in SOURCE_DIMENSIONS
                    )
                )
                cards = self._shared.read(CARDS.staging).select(
                    CARDS.key, *CARDS.attributes
                )
                self._holders = replace(Holders.of(self._shared), cards=cards).written()
        for dimension in SOURCE_DIMENSIONS:
            release.share(dimension.staging, self._shared)
            release.share(dimension.table, self._shared)
        release.append(
            CARDS.table,
            with_insert_audit_times(
                release.read(CARDS.staging).where("create_dt is null"), run_time
            ),
        )
        return self._holders


def _read_dimension(release: Release, dimension: Dimension) -> DataFrame:
    table = dimension.table
    return (
        release.read(table)
        if table in release
        else create_small_df(release.spark, [], SCHEMAS[table])
    )


def add_new_keys(
    release: Release, source: Tables, dimension: Dimension, run_time: datetime
) -> DataFrame:
    """Append source rows with new keys, and return the full dimension with an `is_new` flag."""
    stored = _read_dimension(release, dimension)
    new_rows = filter_new_keys(
        stage_source(release, source, dimension), stored, dimension
    )
    inserted = release.append(
        dimension.table, prepare_inserts(new_rows, dimension, run_time)
    )
    return stored.selectExpr("*", "false as is_new").unionByName(
        inserted.selectExpr("*", "true as is_new")
    )


def add_new_terminals(release: Release, terminals: DataFrame) -> DataFrame:
    """Insert new terminals as if each `file_date` were loaded in order, recording that date in `loaded_on`.

    A new ID is only inserted on the first date it appears, so one pass that keeps that date's rows
    is equivalent to running every nightly load.
    """
    stored = _read_dimension(release, TERMINALS)
    staged = release.replace(TERMINALS.staging, terminals)
    first_seen = staged.groupBy("terminal_id").agg(expr("min(file_date) as first_day"))
    first_seen = first_seen.join(
        distinct_keys(stored, TERMINALS), "terminal_id", "left_anti"
    )
    joined = lookup_join(staged, first_seen, "terminal_id", "left")
    inserts = with_null_audit_times(
        joined.where("terminal_id is null or file_date = first_day")
    )
    inserts = inserts.selectExpr(*TERMINALS.columns, "file_date as loaded_on")
    return release.replace(
        TERMINALS.table, stored.unionByName(inserts, allowMissingColumns=True)
    )


def delete_missing_keys(
    release: Release, dimension: Dimension, snapshot: DataFrame
) -> DataFrame:
    """Delete dimension rows whose key is absent from a full snapshot, and return the deleted rows."""
    marked = mark_missing(release.read(dimension.table), snapshot, dimension)
    release.replace(dimension.table, marked.where("not missing").drop("missing"))
    return marked.where("missing").drop("missing")
