"""Watermarks that track each dimension's load progress, and the incremental extracts based on them."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit

from nightledger.functions.clock import round_to_second, timestamp_literal
from nightledger.operators.frames import create_small_df, union_all
from nightledger.plans.dimension_loads import stage_source
from nightledger.schemas import DIMENSIONS, SOURCE_DIMENSIONS, TERMINALS, Dimension
from nightledger.session import run_concurrently
from nightledger.sources.source_system import extract
from nightledger.sources.tables import Tables
from nightledger.storage.warehouse import Release, Snapshot

LOAD_WATERMARKS_TABLE = "load_marks"
EXTRACT_WATERMARKS_TABLE = "extract_marks"
INITIAL_WATERMARK = datetime(1900, 1, 1)


def stage_all_dimensions(
    release: Release, source: Tables, terminal_rows: DataFrame
) -> None:
    """Overwrite the staging tables of all four dimensions."""
    staging_tasks = (
        partial(stage_source, release, source, dimension)
        for dimension in SOURCE_DIMENSIONS
    )
    run_concurrently(
        release.spark,
        *staging_tasks,
        lambda: release.replace(TERMINALS.staging, terminal_rows),
    )


def advance_load_watermarks(
    release: Release, loaded_dfs: Mapping[Dimension, DataFrame] | None = None
) -> DataFrame:
    """Set each dimension's watermark to its latest timestamp in `loaded_dfs` (default: all staged rows).

    A dimension with no timestamp keeps its current watermark. Missing control rows are created.
    """

    def select_timestamps(dimension: Dimension, df: DataFrame) -> DataFrame:
        timestamp = (
            expr("cast(file_date as timestamp_ntz)")
            if dimension == TERMINALS
            else round_to_second("create_dt")
        )
        return df.select(
            lit(dimension.table).alias("table_name"),
            timestamp.alias("latest"),
            expr("1 as staged"),
        )

    loaded_dfs = loaded_dfs or {
        dimension: release.read(dimension.staging) for dimension in DIMENSIONS
    }
    schema = "table_name string, max_update_dt timestamp_ntz"
    defaults_df = create_small_df(
        release.spark, [(dimension.table, None) for dimension in DIMENSIONS], schema
    )
    watermarks_df = release.read_as(LOAD_WATERMARKS_TABLE, schema).unionByName(
        defaults_df
    )
    combined_df = watermarks_df.unionByName(
        union_all(starmap(select_timestamps, loaded_dfs.items())),
        allowMissingColumns=True,
    )
    watermark = coalesce(
        F.max("latest"), F.max("max_update_dt"), timestamp_literal(INITIAL_WATERMARK)
    ).alias("max_update_dt")
    updated_df = combined_df.groupBy("table_name").agg(
        watermark, expr("count(staged) as staged_rows")
    )
    return release.replace(LOAD_WATERMARKS_TABLE, updated_df)


def _get_extract_watermark(snapshot: Snapshot, dimension: Dimension) -> datetime:
    """Return the last extract's watermark, or the dimension's latest audit timestamp on the first run."""
    if EXTRACT_WATERMARKS_TABLE in snapshot:
        return (
            snapshot.read(EXTRACT_WATERMARKS_TABLE)
            .where(col("dimension") == dimension.table)
            .first()
            .new_mark
        )
    return (
        snapshot.read(dimension.table)
        .selectExpr("max(greatest(create_dt, update_dt))")
        .first()[0]
        or INITIAL_WATERMARK
    )


def filter_changed_since(df: DataFrame, watermark: datetime) -> DataFrame:
    """Return source rows that were last changed after `watermark` or have no audit timestamps.

    The predicate avoids `coalesce` so that it can be pushed down to the source.
    """
    create_dt = col("create_dt")
    update_dt = col("update_dt")
    cutoff = timestamp_literal(watermark)
    return df.where(
        (update_dt > cutoff)
        | (update_dt.isNull() & ((create_dt > cutoff) | create_dt.isNull()))
    )


def extract_changes(release: Release, source: Tables) -> DataFrame:
    """Stage source rows changed since the last watermarks, store the new watermarks, and return the staged keys."""

    def stage_changes(dimension: Dimension) -> tuple[DataFrame, DataFrame]:
        watermark = _get_extract_watermark(release, dimension)
        staged_df = release.replace(
            f"{dimension.staging}_changes",
            filter_changed_since(extract(source, dimension), watermark),
        )
        dimension_col = lit(dimension.table).alias("dimension")
        changed_at = expr("coalesce(update_dt, create_dt) as changed_at")
        keys_df = staged_df.select(
            dimension_col, col(dimension.key).alias("key_value"), changed_at
        )
        new_watermark = greatest(timestamp_literal(watermark), F.max("changed_at"))
        return keys_df, keys_df.agg(
            dimension_col,
            timestamp_literal(watermark).alias("old_mark"),
            new_watermark.alias("new_mark"),
        )

    key_dfs, watermark_dfs = zip(
        *run_concurrently(
            release.spark, *(partial(stage_changes, d) for d in SOURCE_DIMENSIONS)
        ),
        strict=True,
    )
    return union_all(key_dfs).join(
        release.replace(EXTRACT_WATERMARKS_TABLE, union_all(watermark_dfs)), "dimension"
    )
