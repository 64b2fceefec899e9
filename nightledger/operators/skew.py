"""Hot key detection and salted joins for skewed data.

Work is measured in slices. A slice is a quarter of the rows in one shuffle partition, assuming an even distribution.
A key is hot when a sample shows that it fills at least two slices. Missing or overestimating a hot key only
affects a job's load balance, never its result.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, expr

from nightledger.operators.frames import create_small_df
from nightledger.session import shuffle_task_count
from nightledger.storage.scratch import materialize

MIN_SLICE_ROWS_SETTING = "spark.nightledger.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 25_000
SLICES_PER_PARTITION = 4
# Caps the size of the sample, the hot key list and every per-slice table, regardless of data volume.
MAX_SLICES = 100_000
SAMPLED_ROWS_PER_SLICE = 100


def _rows_per_slice(spark: SparkSession, total_rows: int) -> int:
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    return max(
        min_rows,
        total_rows // min(shuffle_task_count(spark) * SLICES_PER_PARTITION, MAX_SLICES),
        1,
    )


def input_size_bytes(df: DataFrame) -> int:
    """Return the total size of the files and tables that `df` reads from."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


class Sample:
    """A lazily computed sample that targets a fixed number of rows per slice.

    Passing `estimated_rows` skips the initial count; an underestimate only makes the slices smaller.
    A `shared` sample is materialized so that one scan can serve several keys.
    """

    def __init__(
        self, df: DataFrame, estimated_rows: int | None = None, shared: bool = False
    ):
        self._rows = df
        self._estimate = estimated_rows
        self._shared = shared

    @cached_property
    def taken(self) -> tuple[DataFrame, int] | None:
        """The sample and the number of sampled rows per slice, or None if no key could fill two slices."""
        total_rows = self._rows.count() if self._estimate is None else self._estimate
        slice_rows = _rows_per_slice(self._rows.sparkSession, total_rows)
        if total_rows < 2 * slice_rows:
            return None
        sampled_per_slice = min(slice_rows, SAMPLED_ROWS_PER_SLICE)
        sample = self._rows.sample(sampled_per_slice / slice_rows, seed=0)
        return (
            materialize(sample, "sample") if self._shared else sample
        ), sampled_per_slice


class HotKeys:
    """The hot values of the given key columns. Truthy if there are any.

    The sample is computed once, on first use, so an instance can be reused for every DataFrame derived from the
    same table. Null is treated as a key value.
    """

    def __init__(self, data: DataFrame | Sample, *keys: str):
        self.keys = keys
        self.sample = data if isinstance(data, Sample) else Sample(data)

    @cached_property
    def _summary(self) -> DataFrame | None:
        return (
            self._summarize(*self.sample.taken).where("_slices >= 2")
            if self.sample.taken
            else None
        )

    @cached_property
    def _found(self) -> list[Row]:
        return [] if self._summary is None else self._summary.collect()

    def _summarize(self, sample: DataFrame, rows_per_slice: int) -> DataFrame:
        return sample.groupBy(*self.keys).agg(
            expr(f"int(count(*) div {rows_per_slice}) as _slices")
        )

    def __bool__(self) -> bool:
        return bool(self._found)

    def mark(self, df: DataFrame, column: str = "_slices") -> DataFrame:
        """Add a summary `column`, by default the number of slices the row's key fills. Null if the key isn't hot."""
        aliases = {key: f"_hot_{key}" for key in self.keys}
        summary = create_small_df(df.sparkSession, self._found, self._summary.schema)
        hot_keys = summary.select(*self.keys, column).withColumnsRenamed(aliases)
        join_condition = expr(
            " and ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
        )
        return df.join(broadcast(hot_keys), join_condition, "left").drop(
            *aliases.values()
        )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def _salt(df: DataFrame) -> Column:
    """Build a salt that spreads a hot key's rows, including exact duplicates, and is stable across task retries."""
    hash_sql = f"bigint(hash({', '.join(df.columns)})) + spark_partition_id()"
    return expr(f"if(_slices is null, 0, int(pmod({hash_sql}, _slices)))")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    at_most: DataFrame | None = None,
) -> DataFrame:
    """Join a large `df` to a `lookup_df` with few rows per key. Supports `inner`, `left`, `left_semi` and `left_anti`.

    A lookup table within the broadcast threshold is broadcast. A larger one is shuffled, with each hot key
    salted across its slices and its lookup rows replicated for every salt. Adaptive query execution can't do this
    for a table that was just aggregated by the join key, which is the usual case here.

    Pass `hot` when `df` is expensive to sample; its columns must be a subset of the join keys. Since Spark
    overestimates the size of join results, `at_most` may be a stored table known to be no smaller than `lookup_df`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df if at_most is None else at_most):
        return df.join(broadcast(lookup_df), keys, how)
    hot = HotKeys(df, *keys) if hot is None else hot
    if not hot:
        return df.join(lookup_df, keys, how)
    salted = hot.mark(df).withColumn("_salt", _salt(df)).drop("_slices")
    all_salts = expr("explode(sequence(0, coalesce(_slices, 1) - 1))")
    replicated = (
        hot.mark(lookup_df.dropna(subset=keys))
        .withColumn("_salt", all_salts)
        .drop("_slices")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
