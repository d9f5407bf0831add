"""Date expressions for seasons, months and weekdays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    dayofweek,
    floor,
    get,
    last_day,
    lit,
    make_date,
)

from tillhouse.functions.conditions import ColumnOrName, as_column

# Each season spans three months, starting in December. Sales with a null date default to autumn.
SEASONS = ("winter", "spring", "summer", "autumn")
UNDATED_SEASON = "autumn"

YEAR_MONTH = ("order_year", "order_month")
NULL_MONTH_KEY = 0


def season(date: ColumnOrName) -> Column:
    """Return the season of a date, or `UNDATED_SEASON` for a null date."""
    season_index = floor(F.month(date) % 12 / 3).cast("int")
    return coalesce(get(lit(list(SEASONS)), season_index), lit(UNDATED_SEASON))


def year_month(date: ColumnOrName = "order_date") -> list[Column]:
    """Extract the `order_year` and `order_month` columns from a date."""
    return [F.year(date).alias("order_year"), F.month(date).alias("order_month")]


def day_of_week(date: ColumnOrName = "order_date") -> Column:
    """Extract the `day_of_week` column from a date (1 = Sunday, 7 = Saturday)."""
    return dayofweek(date).alias("day_of_week")


def calendar_parts(date: ColumnOrName = "order_date") -> list[Column]:
    """Extract the `order_year`, `order_month` and `day_of_week` columns from a date."""
    return [*year_month(date), day_of_week(date)]


def in_month(date: ColumnOrName, month: int, year: int) -> Column:
    """Return whether a date is in the given calendar month. An invalid month matches nothing.

    Uses a range predicate on the raw column so that Spark can push it down to the Parquet scan.
    """
    if not 1 <= month <= 12:
        return lit(False)
    first_day = make_date(lit(year), lit(month), lit(1))
    return as_column(date).between(first_day, last_day(first_day))


def to_month_key(month: int, year: int) -> int:
    """Encode a calendar month as a `yyyyMM` integer."""
    return year * 100 + month


def month_key_from_date(date: ColumnOrName) -> Column:
    """Return a date's month as a `yyyyMM` integer, or `NULL_MONTH_KEY` for a null date."""
    return coalesce(F.year(date) * 100 + F.month(date), lit(NULL_MONTH_KEY))
