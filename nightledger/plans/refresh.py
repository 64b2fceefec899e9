"""Refresh all dimensions in one release: reject overlong rows, insert new keys and delete missing keys."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from nightledger.functions.text import trim_to_widths, overlong_column
from nightledger.operators.frames import union_all
from nightledger.operators.merge import mark_missing, filter_new_keys
from nightledger.plans.dimension_loads import prepare_inserts, with_null_audit_times
from nightledger.plans.marks import (
    LOAD_WATERMARKS_TABLE,
    advance_load_watermarks,
    stage_all_dimensions,
)
from nightledger.schemas import DIMENSIONS, TERMINALS, Dimension
from nightledger.session import run_concurrently
from nightledger.sources.tables import Tables
from nightledger.storage.warehouse import Release, Snapshot, Warehouse


@dataclass(frozen=True)
class _RefreshResult:
    dimension: Dimension
    accepted: DataFrame
    refused: DataFrame
    added: DataFrame
    deleted: DataFrame

    def counts(self, snapshot: Snapshot) -> DataFrame:
        final_df = snapshot.read(self.dimension.table)
        dfs_by_outcome = {
            "refused": self.refused,
            "added": self.added,
            "deleted": self.deleted,
            "final": final_df,
        }
        key_exprs = (
            f"'{self.dimension.table}' as dimension",
            f"{self.dimension.key} as key_value",
        )
        outcomes_df = union_all(
            df.selectExpr(*key_exprs, f"'{outcome}' as fate")
            for outcome, df in dfs_by_outcome.items()
        )
        count_exprs = (
            expr(f"count_if(fate = '{outcome}') as {outcome}_rows")
            for outcome in dfs_by_outcome
        )
        return outcomes_df.groupBy("dimension", "key_value").agg(*count_exprs)


def _refresh_dimension(
    release: Release, dimension: Dimension, run_time: datetime
) -> _RefreshResult:
    target_df = release.read(dimension.table)
    staged_df = release.read(dimension.staging).withColumn(
        "overlong_column", overlong_column(dimension.widths)
    )
    rejected_df = release.replace(
        f"refused_{dimension.subject}", staged_df.where("overlong_column is not null")
    )
    valid_df = staged_df.where("overlong_column is null").withColumns(
        trim_to_widths(dimension.widths)
    )

    new_df = filter_new_keys(valid_df, target_df, dimension)
    inserts_df = (
        with_null_audit_times(new_df)
        if dimension == TERMINALS
        else prepare_inserts(new_df, dimension, run_time)
    )
    # Keys of rejected rows still exist in the source. An empty extract is probably a failure, so it deletes nothing.
    flagged_df = mark_missing(
        target_df,
        target_df if staged_df.isEmpty() else valid_df.unionByName(rejected_df),
        dimension,
    )
    retained_df = flagged_df.where("not missing").drop("missing")
    release.replace(
        dimension.table,
        retained_df.unionByName(
            inserts_df.select(*dimension.columns), allowMissingColumns=True
        ),
    )
    return _RefreshResult(
        dimension, valid_df, rejected_df, inserts_df, flagged_df.where("missing")
    )


def refresh_dimensions(
    warehouse: Warehouse, source: Tables, terminals_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Sync dimension keys with the source and a terminal snapshot, and advance the watermarks in the same release.

    Rows with overlong values are written to `refused_<subject>` with their `overlong_column`. Returns the rejected,
    inserted, deleted and final row counts per dimension and key, along with the dimension's watermark.
    """
    with warehouse.release() as release:
        stage_all_dimensions(release, source, terminals_df)
        results = run_concurrently(
            release.spark,
            *(partial(_refresh_dimension, release, d, run_time) for d in DIMENSIONS),
        )
        advance_load_watermarks(
            release, {result.dimension: result.accepted for result in results}
        )
    snapshot = warehouse.snapshot()
    # Safe to broadcast: one row per dimension.
    watermarks_df = broadcast(
        snapshot.read(LOAD_WATERMARKS_TABLE).selectExpr(
            "table_name as dimension", "max_update_dt"
        )
    )
    return union_all(result.counts(snapshot) for result in results).join(
        watermarks_df, "dimension"
    )
