"""Time-of-day expressions. Times are `HH:mm:ss` strings, which sort and compare chronologically."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    lit,
    lpad,
    regexp_replace,
    substring,
    when,
)

from tillhouse.functions.conditions import ColumnOrName, as_column, flag

# The restaurant's working hours and meal periods. Bounds are inclusive, so 14:59:59 is still lunch.
OPENS, CLOSES = "10:00:00", "23:00:00"
LUNCH_HOURS = (12, 14)
DINNER_HOURS = (18, 20)
LUNCH, DINNER, OTHER = "Lunch", "Dinner", "Other"

_CANONICAL_TIME = r"\A(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_LOOSE_TIME = r"\A\s*(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\s*\z"


def parse_time(text: ColumnOrName) -> Column:
    """Normalize an `H:M:S` string to `HH:mm:ss`, or return null if it is invalid.

    Unpadded fields and surrounding whitespace are accepted. Nearly all values are already
    canonical and need only one regex match.
    """
    text = as_column(text)
    padded = regexp_replace(regexp_replace(text, r"\s", ""), r"\b\d\b", "0$0")
    return when(text.rlike(_CANONICAL_TIME), text).when(text.rlike(_LOOSE_TIME), padded)


def time_of_day(moment: ColumnOrName) -> Column:
    """Return a timestamp's wall-clock time, truncated to whole seconds.

    Built from the individual fields because `date_format` would shift a `timestamp_ntz` value that
    falls in a daylight saving gap of the session time zone.
    """
    return _format_time(F.hour(moment), F.minute(moment), F.second(moment))


def time_from_seconds(seconds: ColumnOrName) -> Column:
    """Convert seconds since midnight to `HH:mm:ss`."""
    seconds = as_column(seconds)
    return _format_time(floor(seconds / 3600), floor(seconds / 60) % 60, seconds % 60)


def hour_of_day(time: ColumnOrName) -> Column:
    """Extract the hour (0 to 23) from a normalized time."""
    return substring(time, 1, 2).cast("int")


def second_of_day(time: ColumnOrName) -> Column:
    """Convert a normalized time to seconds since midnight."""
    minute, second = (substring(time, start, 2).cast("int") for start in (4, 7))
    return hour_of_day(time) * 3600 + minute * 60 + second


def in_working_hours(
    time: ColumnOrName, opens: str = OPENS, closes: str = CLOSES
) -> Column:
    """Return whether a normalized time is within working hours. Null times return false."""
    return coalesce(as_column(time).between(opens, closes), lit(False))


def working_hours_flag(
    time: ColumnOrName, opens: str = OPENS, closes: str = CLOSES
) -> Column:
    """Return 1 if the time is within working hours, otherwise 0."""
    return flag(in_working_hours(time, opens, closes))


def day_part_of_hour(
    hour: ColumnOrName,
    lunch: tuple[int, int] = LUNCH_HOURS,
    dinner: tuple[int, int] = DINNER_HOURS,
) -> Column:
    """Map an hour to `Lunch` or `Dinner`. All other hours and nulls map to `Other`."""
    hour = as_column(hour)
    return (
        when(hour.between(*lunch), LUNCH)
        .when(hour.between(*dinner), DINNER)
        .otherwise(OTHER)
    )


def day_part(
    time: ColumnOrName,
    lunch: tuple[int, int] = LUNCH_HOURS,
    dinner: tuple[int, int] = DINNER_HOURS,
) -> Column:
    """Return the meal period of a normalized time."""
    return day_part_of_hour(hour_of_day(time), lunch, dinner)


def _format_time(*fields: Column) -> Column:
    hour, minute, second = (lpad(field.cast("string"), 2, "0") for field in fields)
    return concat(hour, lit(":"), minute, lit(":"), second)
