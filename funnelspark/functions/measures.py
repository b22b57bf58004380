"""Arithmetic on amounts. Monetary values stay decimal except in ratios and means."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelspark.functions.columns import ColumnOrName, as_column

TOTAL_TYPE = "decimal(38,2)"


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(as_column(value), F.lit(0))


def total(amount: ColumnOrName) -> Column:
    """Aggregate amounts into an exact sum, or null if all are null."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Aggregate amounts into an exact sum, or 0 if all are null."""
    return coalesce_zero(total(amount))


def array_sum(amounts: ColumnOrName) -> Column:
    """Return the exact sum of an array: 0 if it is empty, null if any element is null."""
    return F.aggregate(amounts, F.lit(0).cast(TOTAL_TYPE), lambda acc, x: acc + x)


def mean(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide a sum by its count; null for a count of 0. Spark's `avg` keeps only 6 decimals."""
    return F.try_divide(as_column(amount).cast("double"), count)


def line_total(
    quantity: ColumnOrName = "quantity", price: ColumnOrName = "unit_price"
) -> Column:
    """Multiply quantity by price without rounding; null if either is null."""
    return as_column(quantity) * as_column(price)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 0
) -> Column:
    """Divide and round half away from zero; null unless the denominator is positive.

    Rounding is based on the remainder. Decimal division would first round the quotient to six
    places, turning values just below a half into an exact half.
    """
    scaled = as_column(numerator).cast("decimal(30,2)") * 10**places
    divisor = as_column(denominator).cast("decimal(30,2)")
    remainder = scaled % divisor
    carry = (
        F.when(remainder * 2 >= divisor, 1)
        .when(remainder * -2 >= divisor, -1)
        .otherwise(0)
    )
    quotient = (scaled - remainder) / divisor + carry
    return F.when(divisor > 0, quotient.cast("double") / 10**places)


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percent change to one decimal place; null unless `previous` is positive."""
    return rounded_ratio(
        (as_column(current) - as_column(previous)) * 100, previous, places=1
    )


def assign_segment(
    value: ColumnOrName, lower_bounds: Mapping[str, int], default: str
) -> Column:
    """Return the label of the highest lower bound met; `default` if none is or `value` is null."""
    sorted_bounds = sorted(lower_bounds.items(), key=lambda item: item[1], reverse=True)
    cases = (F.when(as_column(value) >= bound, label) for label, bound in sorted_bounds)
    return F.coalesce(*cases, F.lit(default))
