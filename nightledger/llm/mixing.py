"""Sample a corpus to match target source, language and topic proportions at once, using only DataFrame functions.

Token counts are aggregated into a contingency table with one cell per combination of values. Iterative proportional
fitting, or raking (Deming and Stephan, 1940), rescales the cell weights to each column's target marginals in turn until
convergence. A cell's weight, capped at 1, is its documents' sampling probability. Sampling is without replacement.
"""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    xxhash64,
)

from nightledger.llm.tables import pack_columns, unpack_columns, written, written_step
from nightledger.operators.frames import union_all
from nightledger.operators.skew import HotKeys, Sample, lookup_join

_SWEEPS_PER_STEP = 5
# If a step changes the maximum error by less than this fraction, the targets conflict with each other or the corpus.
_STALLED = 0.01
# Keeps a cell's weight finite when its target exceeds the available tokens.
_GREATEST_WEIGHT = 1e12
_EXPECTED = "sum(tokens * least(weight, 1d))"


@dataclass(frozen=True)
class WeightedTarget:
    """Target weights keyed by column value (string or None). All unlisted values share the weight `rest`."""

    weights: Mapping[str | None, float]
    rest: float = 0.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.rest)
        ):
            raise ValueError("target weights must be finite and not negative")

    def key_of(self, value: Column) -> Column:
        """Return the value's 1-based index in `weights`, or 0 if it is not listed."""
        keys = array(*(array(lit(name).cast("string")) for name in self.weights)).cast(
            "array<array<string>>"
        )
        return array_position(keys, array(value.cast("string")))

    def weigh(self, totals: DataFrame, keep_share: float) -> DataFrame:
        """Add a target `weight` column to the per-`key` token totals."""
        weights = array(
            *(lit(float(weight)) for weight in (self.rest, *self.weights.values()))
        )
        return totals.withColumn("weight", get(weights, col("key").cast("int")))


@dataclass(frozen=True)
class TemperatureTarget:
    """Targets proportional to each value's token count raised to `exponent`: 1 keeps the distribution, 0 is uniform.

    Each value has its own target, capped at its available tokens. Any shortfall is redistributed to the other values.
    """

    exponent: float

    def key_of(self, value: Column) -> Column:
        return value.cast("string")

    def weigh(self, totals: DataFrame, keep_share: float) -> DataFrame:
        """Add a target `weight` for each `key`: `tokens ** exponent` times a common scale factor, capped at `tokens`.

        Assuming the wrong number of capped values underestimates the factor, so the largest candidate is correct.
        Only distinct counts are sorted, and at most sqrt(2N) distinct counts can sum to N.
        """
        tokens = col("tokens")
        power = F.pow("tokens", float(self.exponent))
        window = Window.orderBy(power / tokens, tokens).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        token_sum = F.sum(tokens * col("count"))
        total = token_sum.over(Window.partitionBy())
        scale = (keep_share * total - (total - token_sum.over(window))) / F.sum(
            power * col("count")
        ).over(window)
        scales = totals.groupBy("tokens").count().select(scale.alias("multiple"))
        return totals.withColumn(
            "weight", least(tokens, power * scales.agg(F.max("multiple")).scalar())
        )


def word_count(text: str = "text") -> Column:
    """Count whitespace-separated words, as a proxy for tokens when the corpus has no token counts."""
    return regexp_count(text, lit(r"\S+"))


def _keys(
    docs: DataFrame, targets: Mapping[str, WeightedTarget | TemperatureTarget]
) -> dict[str, Column]:
    """Build a document's cell keys (`key_0`, ...). Each is wrapped in a one-element array to make joins null-safe."""
    return {
        f"key_{axis}": array(target.key_of(docs[name]))
        for axis, (name, target) in enumerate(targets.items())
    }


def _compute_token_targets(
    cells: DataFrame,
    axis: int,
    target: WeightedTarget | TemperatureTarget,
    keep_share: float,
) -> DataFrame:
    """Compute the target token count per column value, e.g. `goal_0` for `key_0`. Absent values get no allocation."""
    totals = cells.groupBy(col(f"key_{axis}")[0].alias("key")).agg(
        expr("sum(tokens) as tokens")
    )
    totals = written(target.weigh(totals, keep_share), "targets")
    total_tokens, total_weight = totals.agg(F.sum("tokens"), F.sum("weight")).first()
    target_tokens = (
        col("weight") / total_weight * keep_share * total_tokens
        if total_weight
        else lit(0.0)
    )
    return totals.select(
        array("key").alias(f"key_{axis}"), target_tokens.alias(f"goal_{axis}")
    )


def _compute_target_ratios(cells: DataFrame, axis: int, ratio_sql: str) -> DataFrame:
    """Evaluate `ratio_sql` over the `goal` and `expected` token counts for each value of a column."""
    totals = cells.groupBy(f"key_{axis}").agg(
        expr(f"max(goal_{axis}) as goal"), expr(f"{_EXPECTED} as expected")
    )
    return totals.selectExpr(f"key_{axis}", f"coalesce({ratio_sql}, 0d) as ratio")


def _run_raking_iteration(
    cells: DataFrame, goals: Sequence[DataFrame], hot: Sequence[HotKeys]
) -> DataFrame:
    """Run a batch of raking sweeps.

    Each rescaling reads the cells twice, so they are materialized in between to keep the query plan from doubling.
    """
    for i, axis in enumerate([*range(len(goals))] * _SWEEPS_PER_STEP):
        cells = written(cells, "cells") if i else cells
        factors = _compute_target_ratios(cells, axis, "try_divide(goal, expected)")
        cells = lookup_join(
            cells, factors, f"key_{axis}", hot=hot[axis], at_most=goals[axis]
        )
        cells = cells.withColumn(
            "weight", least(expr("weight * ratio"), lit(_GREATEST_WEIGHT))
        ).drop("ratio")
    return cells


def _fit_raking_weights(
    cells: DataFrame, goals: Sequence[DataFrame], tolerance: float, max_sweeps: int
) -> DataFrame:
    """Add the fitted `weight` column. No task has to hold all cells, or even all cells for a single value."""
    axes, sample = range(len(goals)), Sample(cells)
    hot_keys = [HotKeys(sample, f"key_{axis}") for axis in axes]
    for axis in axes:
        cells = lookup_join(cells, goals[axis], f"key_{axis}", hot=hot_keys[axis])
    cells, max_error = cells.withColumn("weight", lit(1.0)), math.inf
    for _ in range(0, max_sweeps, _SWEEPS_PER_STEP):
        cells, prev_error = (
            written_step(
                cells.sparkSession,
                partial(_run_raking_iteration, cells, goals, hot_keys),
                "cells",
            ),
            max_error,
        )
        errors = union_all(
            _compute_target_ratios(
                cells, axis, "abs(try_divide(expected, goal) - 1)"
            ).select("ratio")
            for axis in axes
        )
        max_error = errors.agg(F.max("ratio")).first()[0] or 0
        if max_error <= tolerance:
            return cells
        if math.isclose(max_error, prev_error, rel_tol=_STALLED):
            break
    warnings.warn(
        f"the corpus can't meet all targets at once; the worst is missed by {max_error:.1%}",
        stacklevel=3,
    )
    return cells


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, WeightedTarget | TemperatureTarget],
    keep_share: float,
    tokens: Column | None = None,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_sweeps: int = 50,
) -> DataFrame:
    """Add `n_tokens`, the calibrated `probability`, and a `sampled` flag determined by hashing `doc_id` and `seed`.

    In expectation, the sample contains `keep_share` of all `tokens` and matches each column's distribution in `targets`
    within the relative `tolerance`. If the targets can't be met, the last sweep's weights are used, which favour later
    columns, and a warning reports the maximum relative error. The corpus is scanned twice, and is shuffled only if the
    contingency table is too large to broadcast.

    Null is treated as a regular value, null or empty texts have no tokens, and cells with no tokens are never sampled.
    Duplicate rows each count, and rows with the same `doc_id`, including null, share one random draw. Existing columns
    with the three output names are overwritten, and all others are preserved. Empty input returns an empty result.
    """
    tokens = greatest(
        (word_count() if tokens is None else tokens).cast("bigint"), lit(0)
    )
    keys = _keys(docs, targets)
    cells = docs.groupBy(*(key.alias(name) for name, key in keys.items())).agg(
        F.sum(tokens).alias("tokens")
    )
    cells = written(cells, "token-counts").where("tokens > 0")
    goals = [
        _compute_token_targets(cells, axis, target, keep_share)
        for axis, target in enumerate(targets.values())
    ]
    cells = _fit_raking_weights(cells, goals, tolerance, max_sweeps).selectExpr(
        *keys, "least(weight, 1d) as probability"
    )

    random_draw = shiftrightunsigned(
        xxhash64(lit("mix"), lit(seed), docs["doc_id"]), 11
    ) / float(1 << 53)
    rows = pack_columns(docs, **keys, n_tokens=tokens, draw=random_draw)
    # The cells are materialized, so Spark broadcasts them if they fit and can split skewed partitions otherwise.
    rows = rows.join(cells, list(keys), "left").fillna({"probability": 0.0})
    return unpack_columns(
        rows.withColumn("sampled", expr("draw < probability")),
        "n_tokens",
        "probability",
        "sampled",
    )
