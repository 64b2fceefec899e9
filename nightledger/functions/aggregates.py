"""Aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def sum_amount(amount: str) -> Column:
    """Return the exact sum of an amount expression, or 0 if the input is empty or all null."""
    return expr(f"cast(coalesce(sum({amount}), 0) as decimal(28,2))")
