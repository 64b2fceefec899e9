"""Skew-resistant window functions over each key's ordered rows.

A standard window sorts all rows of a key in one task, and adaptive query execution never splits it. Here each
hot key is range-partitioned into slices, and each slice is its own window partition, in the same shuffle as
the other keys. Only the first few rows of a slice then lack their preceding rows, so they are recomputed
from the rows at the slice boundaries. The result is identical to that of a standard window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    expr,
    lead,
    spark_partition_id,
)

from nightledger.operators.frames import nulls_last_sort_key
from nightledger.operators.skew import HotKeys, Sample
from nightledger.storage.scratch import materialize


class SliceBoundaries(HotKeys):
    """Hot keys, with range boundaries on the `along` columns that split each key into roughly equal slices.

    Only sampled rows that match the SQL condition `among` are considered.
    """

    def __init__(
        self,
        data: DataFrame | Sample,
        *keys: str,
        along: Sequence[str],
        among: str = "true",
    ):
        self._point = nulls_last_sort_key(along)
        self._among = among
        super().__init__(data, *keys)

    def _summarize(self, sample: DataFrame, rows_per_slice: int) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy("_point")
        )
        return (
            sample.where(self._among)
            .withColumn("_point", expr(self._point))
            .withColumn("_place", row_number)
            .where(f"_place % {rows_per_slice} = 0")
            .groupBy(*self.keys)
            .agg(
                expr("int(count(*)) as _slices"),
                expr("sort_array(collect_list(_point)) as _cuts"),
            )
        )

    @property
    def too_coarse(self) -> bool:
        """Whether any key has two or more slices' worth of rows with the same sort value, which can't be split."""
        return any(
            a == b
            for key in self._found
            for a, b in zip(key["_cuts"], key["_cuts"][2:], strict=False)
        )

    def slice(self, df: DataFrame) -> DataFrame:
        """Add `_slice`: the number of the key's boundaries that precede the row, or null if the key isn't hot."""
        initial_cols = {
            "_point": expr(self._point),
            "_slice": expr("if(_cuts is null, null, 0)"),
        }
        df = self.mark(df, "_cuts").withColumns(initial_cols)
        # Unroll the binary search so that it stays within whole-stage codegen.
        for bit in reversed(
            range(max(key["_slices"] for key in self._found).bit_length())
        ):
            past_boundary = f"get(_cuts, _slice + {2**bit - 1}) < _point"
            df = df.withColumn(
                "_slice", expr(f"_slice + if({past_boundary}, {2**bit}, 0)")
            )
        return df.drop("_cuts", "_point")


def _lag_columns(
    window: WindowSpec, max_lag: int, columns: Sequence[str]
) -> dict[str, Column]:
    return {
        f"{name}_{lag}": F.lag(name, lag).over(window)
        for name in columns
        for lag in range(1, max_lag + 1)
    }


class KeyedSequences:
    """Rows partitioned by `keys` and sorted by `order` with nulls last. Rows with a null key are dropped.

    Rows that tie on all `order` columns have no guaranteed order. Pass `boundaries` to reuse a sample; they must
    be computed on a subset of `keys`, along the first of the `order` columns.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        boundaries: SliceBoundaries | None = None,
    ):
        if boundaries is None:
            boundaries = SliceBoundaries(df, *keys, along=order[:1])
        if boundaries and boundaries.too_coarse:
            # Break ties by input partition ID so that even a long run of identical rows can be split.
            df = df.withColumn("_origin", spark_partition_id())
            boundaries = SliceBoundaries(
                df, *boundaries.keys, along=[*order, "_origin"]
            )
        keyed = df.where(" and ".join(f"{key} is not null" for key in keys))
        self._keys = list(keys)
        self._is_sliced = bool(boundaries)
        self._rows = boundaries.slice(keyed).drop("_origin") if boundaries else keyed
        self._window = Window.partitionBy(
            *keys, *(["_slice"] if boundaries else [])
        ).orderBy(*map(asc_nulls_last, order))

    def with_previous(
        self,
        max_lag: int,
        *columns: str,
        where: str = "true",
        position: str | None = None,
    ) -> DataFrame:
        """Add lag columns `<column>_1` to `<column>_<max_lag>`.

        `where` is a SQL filter on those columns; only matching rows and slice boundary rows are materialized.
        `position` names an optional column for the 1-based row number within each key.
        """
        lagged = self._rows.withColumns(_lag_columns(self._window, max_lag, columns))
        lagged = lagged.withColumn("_place", F.row_number().over(self._window))
        if self._is_sliced:
            is_head = f"_slice is not null and _place <= {max_lag}"
            is_tail = (
                col("_slice").isNotNull()
                & lead("_slice", max_lag).over(self._window).isNull()
            )
            filtered = lagged.withColumn("_at_end", expr(is_head) | is_tail).where(
                f"_at_end or ({where})"
            )
            filtered = materialize(filtered, "slices")
            boundary_rows = filtered.where("_at_end")
            key_window = Window.partitionBy(*self._keys).orderBy("_slice", "_place")
            head_rows = boundary_rows.withColumns(
                _lag_columns(key_window, max_lag, columns)
            ).where(is_head)
            lagged = filtered.where(f"not ({is_head})").unionByName(head_rows)
            if position:
                lagged = self._carry_over(lagged, boundary_rows, "_place")
        result = lagged.where(where).drop("_slice", "_at_end")
        return (
            result.withColumn(position, expr("bigint(_place)")) if position else result
        ).drop("_place")

    def with_running_count(self, count_col: str, condition: str) -> DataFrame:
        """Add a per-key running count of rows that match a SQL condition, including the current row."""
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        counted = self._rows.withColumn(
            count_col, expr(f"count_if({condition})").over(running_window)
        )
        if not self._is_sliced:
            return counted
        counted = materialize(counted, "slices")
        return self._carry_over(
            counted, counted.where("_slice is not null"), count_col
        ).drop("_slice")

    def _carry_over(
        self, df: DataFrame, boundary_rows: DataFrame, count_col: str
    ) -> DataFrame:
        """Convert a per-slice running count to a per-key one by adding the totals of the preceding slices."""
        slice_keys = [*self._keys, "_slice"]
        preceding = (
            Window.partitionBy(*self._keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = boundary_rows.groupBy(*slice_keys).agg(
            F.sum(F.max(count_col)).over(preceding).alias("_carried")
        )
        # Safe to broadcast: there is one row per slice, and the number of slices is bounded.
        joined = df.join(broadcast(offsets), slice_keys, "left")
        return joined.withColumn(
            count_col, expr(f"{count_col} + coalesce(_carried, 0)")
        ).drop("_carried")
