"""Common DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow. Unlike one made from a list, it has a known size and needs no Python tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def max_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the `order` columns of each key's maximum row (nulls sort lowest), plus any extra aggregates.

    Uses an aggregate rather than a window, so a hot key is partially aggregated before the shuffle.
    """
    max_struct = expr(f"max(struct({', '.join(order)})) as _winner")
    return (
        df.groupBy(*keys)
        .agg(max_struct, *aggregates)
        .selectExpr("*", "_winner.*")
        .drop("_winner")
    )


def _first_or_last_per_key(
    agg_func: str, df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    aggregated = df.groupBy(*keys).agg(
        expr(f"{agg_func}({nulls_last_sort_key(order)}) as _winner")
    )
    return aggregated.selectExpr(*keys, *(f"_winner.{name}" for name in order))


def nulls_last_sort_key(order: Sequence[str]) -> str:
    """Build a SQL struct expression that sorts by the `order` columns, ascending with nulls last."""
    return f"struct({', '.join(f'{name} is null, {name}' for name in order)})"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the `order` columns of each key's first row, sorted ascending with nulls last."""
    return _first_or_last_per_key("min", df, keys, order)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the `order` columns of each key's last row, sorted ascending with nulls last."""
    return _first_or_last_per_key("max", df, keys, order)


def label_rows(df: DataFrame, label_col: str, conditions: dict[str, str]) -> DataFrame:
    """Emit each row once per matching SQL condition, with that condition's label in `label_col`."""
    labels = ", ".join(
        f"if({condition}, '{label}', null)" for label, condition in conditions.items()
    )
    matches_any = " or ".join(f"({condition})" for condition in conditions.values())
    labelled = df.where(matches_any).selectExpr(
        "*", f"explode(array({labels})) as {label_col}"
    )
    return labelled.where(f"{label_col} is not null")


def filter_latest_delivery(df: DataFrame) -> DataFrame:
    """Return the rows with the latest `file_date`."""
    return df.where(col("file_date") == df.agg(F.max("file_date")).scalar())
