"""Global ranking and row numbering without sorting the whole table in a single partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from nightledger.operators.skew import lookup_join
from nightledger.storage.scratch import materialize

# `monotonically_increasing_id` stores the row index in this many low bits, and the partition ID above them.
_ROW_BITS = 33


def rank_by_counts(df: DataFrame, rank_col: str, *count_cols: str) -> DataFrame:
    """Add a 1-based rank by `count_cols` in descending order. Ties share a rank and leave gaps, as in SQL `RANK`.

    Only the distinct counts are sorted. At most sqrt(2N) distinct counts can sum to N, so a trillion
    events produce fewer than 1.5 million of them.
    """
    df = materialize(df, "ranked")
    preceding = Window.orderBy(*map(desc, count_cols)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = coalesce(F.sum("count").over(preceding), lit(0)) + 1
    ranks = df.groupBy(*count_cols).count().select(*count_cols, rank.alias(rank_col))
    return lookup_join(df, ranks, count_cols).selectExpr(*df.columns, rank_col)


def number_rows(df: DataFrame, index_col: str, *order: str) -> DataFrame:
    """Add a 0-based row index by `order`, which must have no ties. Only partition row counts go to a single task."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = materialize(
        ordered.withColumn(index_col, monotonically_increasing_id()), "numbered"
    )
    indexed = indexed.withColumn("_partition", shiftright(index_col, _ROW_BITS))
    offset = F.sum("count").over(Window.orderBy("_partition")) - col("count")
    partition_offsets = (
        indexed.groupBy("_partition")
        .count()
        .select("_partition", offset.alias("_start"))
    )
    row_index = col("_start") + col(index_col) % (1 << _ROW_BITS)
    return indexed.join(broadcast(partition_offsets), "_partition").select(
        *df.columns, row_index.alias(index_col)
    )
