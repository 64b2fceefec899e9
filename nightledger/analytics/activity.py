"""Card activity metrics: lag features, transaction velocity and turnover."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from nightledger.fraud.probing import build_card_sequences
from nightledger.functions.aggregates import sum_amount
from nightledger.functions.clock import (
    to_calendar_date,
    to_epoch_seconds,
    seconds_between,
)
from nightledger.operators.skew import lookup_join

_TWENTY_MINUTES, _HOUR, _DAY = 1200, 3600, 86400


def add_previous_operations(transactions: DataFrame) -> DataFrame:
    """Return each operation with its per-card sequence number, three previous amounts and results, and time gaps."""
    lagged = build_card_sequences(transactions).with_previous(
        3, "trans_date", "amt", "oper_result", position="seq_no"
    )
    return lagged.select(
        "card_num",
        "seq_no",
        "trans_id",
        "trans_date",
        "amt",
        "oper_result",
        *(col(f"amt_{lag}").alias(f"prev_amt_{lag}") for lag in (1, 2, 3)),
        *(col(f"oper_result_{lag}").alias(f"prev_result_{lag}") for lag in (1, 2, 3)),
        *(
            seconds_between(f"trans_date_{lag}", "trans_date").alias(
                f"seconds_since_{lag}"
            )
            for lag in (1, 3)
        ),
    )


def _trailing_sum(measure: str, seconds: int) -> Column:
    """Compute a rolling sum as the difference of two cumulative sums; a sliding frame would re-aggregate per row."""
    window = Window.partitionBy("card_num", "day").orderBy("second")
    running_sum = F.sum(measure).over(
        window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sum_before_window = F.sum(measure).over(
        window.rangeBetween(Window.unboundedPreceding, -seconds - 1)
    )
    return running_sum - coalesce(sum_before_window, lit(0))


def compute_card_velocity(transactions: DataFrame) -> DataFrame:
    """Compute rolling operation counts, reject counts and spending for each second in which a card was used.

    Rows are pre-aggregated per second and partitioned by card and day, with the last hour of each day replicated
    into the next. This bounds a window partition at 90,000 rows, even for a hot card.
    """
    per_second = (
        transactions.where("card_num is not null and trans_date is not null")
        .groupBy("card_num", "trans_date")
        .agg(
            expr("count(*) as operations"),
            expr("count_if(oper_result = 'REJECT') as rejects"),
            expr(
                "cast(coalesce(sum(if(oper_result = 'SUCCESS', amt, null)), 0) as decimal(27,2)) as spent"
            ),
        )
        .withColumn("second", to_epoch_seconds("trans_date"))
    )
    day_buckets_expr = (
        f"explode(sequence(floor(second / {_DAY}), floor((second + {_HOUR}) / {_DAY})))"
    )
    rolling_metrics = {
        "operations_20m": _trailing_sum("operations", _TWENTY_MINUTES),
        "rejects_20m": _trailing_sum("rejects", _TWENTY_MINUTES),
        "operations_1h": _trailing_sum("operations", _HOUR),
        "success_amt_1h": _trailing_sum("spent", _HOUR).cast("decimal(28,2)"),
    }
    return (
        per_second.withColumn("day", expr(day_buckets_expr))
        .withColumns(rolling_metrics)
        .where(f"day = floor(second / {_DAY})")
        .select("card_num", "trans_date", *rolling_metrics)
    )


def get_terminal_cities(terminals: DataFrame) -> DataFrame:
    """Return one `terminal_city` per `terminal`, taking the minimum if there are several."""
    return terminals.groupBy(expr("terminal_id as terminal")).agg(
        expr("min(terminal_city) as terminal_city")
    )


def aggregate_city_turnover(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Aggregate operations, rejects, turnover and cards by day, city and operation type, counting each row once."""
    operations = transactions.select(
        "terminal", "trans_date", "oper_type", "oper_result", "amt", "card_num"
    )
    return (
        lookup_join(operations, get_terminal_cities(terminals), "terminal", "left")
        .groupBy(
            to_calendar_date("trans_date").alias("business_date"),
            "terminal_city",
            "oper_type",
        )
        .agg(
            expr("count(*) as transactions"),
            expr("count_if(oper_result = 'SUCCESS') as successes"),
            expr("count_if(oper_result = 'REJECT') as rejects"),
            sum_amount("if(oper_result = 'SUCCESS', amt, null)").alias("success_amt"),
            expr("count(distinct card_num) as cards"),
        )
        .withColumn("reject_rate", expr("try_divide(rejects, successes + rejects)"))
    )
