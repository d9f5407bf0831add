"""Column expressions for monetary amounts, ratios and percentages.

Amounts are summed as decimals so that totals are exact regardless of row order. They are cast
to double only in final reports.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from tillhouse.functions.conditions import ColumnOrName, as_column

SHARE_PLACES = 4


def line_amount(
    price: ColumnOrName = "price", quantity: ColumnOrName = "quantity"
) -> Column:
    """Return price times quantity, or null if either is null."""
    return as_column(price) * as_column(quantity)


def line_revenue() -> Column:
    """Return the line amount for sales within working hours, otherwise null."""
    return when(col("working_hours") == 1, line_amount())


def keyword_units() -> Column:
    """Return a fact row's quantity if its ingredients contain the keyword, otherwise null."""
    return when(col("has_keyword") == 1, col("quantity"))


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is 0."""
    return ratio(as_column(part) * 100, total)


def rounded_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return a percentage of two integers, using decimal division so ties round away from zero."""
    part, total = (as_column(value).cast("decimal(19,0)") for value in (part, total))
    return F.round(try_divide(part * 100, total), SHARE_PLACES).cast("double")
