"""Merge staged rows into a dimension table with the same columns.

Keys are compared exactly and may be duplicated on both sides. Null keys never match.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from nightledger.functions.clock import round_to_second, timestamp_literal
from nightledger.operators.frames import max_per_key
from nightledger.operators.skew import lookup_join
from nightledger.schemas import Dimension


def distinct_keys(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct non-null keys."""
    return df.select(dimension.key).dropna().distinct()


def _latest_per_key(df: DataFrame, dimension: Dimension) -> DataFrame:
    keyed = df.where(f"{dimension.key} is not null")
    return max_per_key(
        keyed, [dimension.key], ["update_dt", "create_dt", *dimension.attributes]
    )


def _pack_non_key_columns(
    df: DataFrame, dimension: Dimension, struct_col: str
) -> DataFrame:
    return df.selectExpr(
        dimension.key, f"struct({', '.join(dimension.columns[1:])}) as {struct_col}"
    )


def _resolve_merge_actions(
    joined: DataFrame, dimension: Dimension, run_time: datetime, if_unstaged: str
) -> DataFrame:
    """Determine the merge `action` and output row for each pair of `stored` and `staged` structs."""
    has_changes = " or ".join(
        f"stored.{name} is distinct from staged.{name}" for name in dimension.attributes
    )
    action = f"""
        case when stored is null then 'inserted' when staged is null then '{if_unstaged}'
             when {has_changes} then 'updated' else 'kept' end as action"""
    create_dt = when(expr("stored is null"), round_to_second("staged.create_dt"))
    update_dt = when(expr("action = 'updated'"), timestamp_literal(run_time))
    return joined.selectExpr("*", action).select(
        dimension.key,
        *(
            expr(f"if(staged is null, stored.{attr}, staged.{attr}) as {attr}")
            for attr in dimension.attributes
        ),
        create_dt.otherwise(col("stored.create_dt")).alias("create_dt"),
        update_dt.otherwise(col("stored.update_dt")).alias("update_dt"),
        "action",
    )


def with_insert_audit_times(
    staged: DataFrame, default_create_dt: datetime | None = None
) -> DataFrame:
    """Set audit timestamps for inserts: `create_dt` is rounded to the second or defaulted, and `update_dt` is null."""
    create_dt: Column = coalesce(
        round_to_second("create_dt"), timestamp_literal(default_create_dt)
    )
    return staged.withColumns(
        {"create_dt": create_dt, "update_dt": timestamp_literal(None)}
    )


def filter_new_keys(
    staged: DataFrame, stored: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return staged rows whose key is not in the dimension, including duplicates and null keys."""
    return lookup_join(
        staged, distinct_keys(stored, dimension), dimension.key, "left_anti"
    )


def mark_missing(
    stored: DataFrame, snapshot: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add a `missing` flag for rows whose key is absent from a full snapshot. Null keys are never flagged."""
    snapshot_keys = distinct_keys(snapshot, dimension).withColumn("_present", lit(True))
    joined = lookup_join(stored, snapshot_keys, dimension.key, "left")
    return joined.selectExpr(
        *stored.columns, f"{dimension.key} is not null and _present is null as missing"
    )


def upsert(
    stored: DataFrame, staged: DataFrame, dimension: Dimension, run_time: datetime
) -> DataFrame:
    """Apply each key's latest staged row to all matching stored rows, and insert one row per new key.

    Returns the full dimension, with `action`: `inserted`, `updated` or `kept`. No rows are deleted.
    """
    latest = _pack_non_key_columns(
        _latest_per_key(staged, dimension), dimension, "staged"
    )
    existing = lookup_join(
        _pack_non_key_columns(stored, dimension, "stored"),
        latest,
        dimension.key,
        "left",
    )
    inserts = latest.join(distinct_keys(stored, dimension), dimension.key, "left_anti")
    combined = existing.unionByName(inserts, allowMissingColumns=True)
    return _resolve_merge_actions(combined, dimension, run_time, if_unstaged="kept")


def sync_dimension(
    stored: DataFrame, staged: DataFrame, dimension: Dimension, run_time: datetime
) -> DataFrame:
    """Return one row per non-null key on either side, with `action`: `inserted`, `updated`, `deleted` or `kept`."""
    before = _pack_non_key_columns(
        _latest_per_key(stored, dimension), dimension, "stored"
    )
    after = _pack_non_key_columns(
        _latest_per_key(staged, dimension), dimension, "staged"
    )
    return _resolve_merge_actions(
        before.join(after, dimension.key, "full"),
        dimension,
        run_time,
        if_unstaged="deleted",
    )


def find_changed_keys(
    stored: DataFrame, staged: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the `inserted`, `deleted` and `changed` keys, with `changed_columns` for the changed ones.

    An attribute has changed if its set of values differs between the two sides. To avoid collecting sets, each
    value gets a bitmask of the sides it appears on; a missing bit indicates a difference.
    """
    stored_bit, staged_bit, both_bits = 1, 2, 3
    unpivot_sql = f"posexplode(array({', '.join(f'string({attr})' for attr in dimension.attributes)})) as (place, value)"

    def unpivot_attributes(df: DataFrame, side_bit: int) -> DataFrame:
        keyed = df.where(f"{dimension.key} is not null")
        return keyed.selectExpr(
            f"{dimension.key} as key_value", f"{side_bit} as sides", unpivot_sql
        )

    changed_cols = (
        f"if(getbit(places, {pos}) = 1, '{attr}', null)"
        for pos, attr in enumerate(dimension.attributes)
    )
    return (
        unpivot_attributes(stored, stored_bit)
        .unionByName(unpivot_attributes(staged, staged_bit))
        .groupBy("key_value", "place", "value")
        .agg(expr("bit_or(sides) as sides"))
        .groupBy("key_value")
        .agg(
            expr(
                f"bit_or(if(sides = {both_bits}, 0L, shiftleft(1L, place))) as places"
            ),
            expr("bit_or(sides) as sides"),
        )
        .where("places != 0")
        .selectExpr(
            "key_value",
            f"decode(sides, {stored_bit}, 'deleted', {staged_bit}, 'inserted', 'changed') as change_type",
            f"if(sides = {both_bits}, concat_ws(',', {', '.join(changed_cols)}), null) as changed_columns",
        )
    )
