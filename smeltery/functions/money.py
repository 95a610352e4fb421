"""Exact decimal arithmetic for monetary values, with fixed result types for amounts, line costs and totals."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(10,2)"
LINE_COST_TYPE = "decimal(20,2)"
TOTAL_TYPE = "decimal(38,2)"


def line_cost(quantity_col: str, price_col: str) -> Column:
    return (F.col(quantity_col) * F.col(price_col)).cast(LINE_COST_TYPE)


def total(amount_col: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount_col).cast(TOTAL_TYPE)


def total_or_zero(amount_col: Column | str) -> Column:
    return F.coalesce(amount_col, F.lit(0)).cast(TOTAL_TYPE)


def average(total_col: str, count_col: str) -> Column:
    """Divide a non-negative total by its count, rounding half up to the nearest cent.

    Integer division avoids the double rounding of decimal division, regardless of the count.
    """
    cents = F.call_function(
        "div", F.col(total_col) * 200 + F.col(count_col), F.col(count_col) * 2
    )
    return (cents * F.lit(Decimal("0.01"))).cast(AMOUNT_TYPE)
