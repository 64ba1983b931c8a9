"""Flags, ratios and exact monetary arithmetic. Division by zero returns null instead of raising an error."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions import ColumnLike, column

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def total(value: ColumnLike) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return the unrounded quotient as a double."""
    return F.try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def percent(part: ColumnLike, whole: ColumnLike) -> Column:
    """Return `part` as an unrounded percentage of `whole`."""
    return ratio(column(part).cast("double") * 100, whole)


def round_to_cents(amount: ColumnLike) -> Column:
    """Round a decimal amount to cents using half-even (banker's) rounding."""
    return F.bround(amount, 2).cast(MONEY_TYPE)


def rounded_quotient(
    numerator: ColumnLike,
    denominator: ColumnLike,
    scale: int = 0,
    *,
    half_even: bool = True,
) -> Column:
    """Divide integers or decimals and round the exact quotient once, with ties to even or away from zero.

    This avoids double rounding: Spark's own division rounds the quotient of two high-precision decimals to six places.
    """
    dividend = column(numerator) * 10**scale
    divisor = F.nullif(column(denominator), F.lit(0))
    quotient = F.call_function("div", dividend, divisor)
    half_cmp = F.abs(dividend % divisor) * 2 - F.abs(divisor)
    round_away = (
        (half_cmp > 0) | ((half_cmp == 0) & (quotient % 2 != 0))
        if half_even
        else half_cmp >= 0
    )
    rounded = quotient + F.when(~round_away, 0).when(
        (dividend < 0) == (divisor < 0), 1
    ).otherwise(-1)
    return rounded * F.lit(Decimal(1).scaleb(-scale)) if scale else rounded


def nan_to_null(value: ColumnLike) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it would pass any "greater than" check."""
    return F.nanvl(column(value), F.lit(None))


def clip(value: ColumnLike, low: float, high: float) -> Column:
    """Clip a value to the range [low, high], preserving nulls."""
    value = column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def sum_array_field(array_col: ColumnLike, field: str) -> Column:
    """Sum an integer field over an array of structs, treating nulls as 0. Return null for a null or empty array."""
    values = column(array_col)[field]
    summed = F.aggregate(
        values, F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x, F.lit(0))
    )
    return F.when(F.size(values) > 0, summed)
