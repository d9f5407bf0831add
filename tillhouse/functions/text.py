"""String expressions for searching and splitting ingredient lists and product codes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lower,
    split,
    transform,
    trim,
)

from tillhouse.functions.conditions import ColumnOrName, flag

# The ingredient whose popularity is tracked in the marts.
KEYWORD = "Olives"


def keyword_flag(text: ColumnOrName, keyword: str = KEYWORD) -> Column:
    """Return 1 if the text contains the keyword, otherwise 0. Ignores case but not accents."""
    return flag(lower(text).contains(keyword.lower()))


def fold(text: ColumnOrName) -> Column:
    """Trim and lowercase text to normalize it for comparison."""
    return lower(trim(text))


def ingredient_list(text: ColumnOrName) -> Column:
    """Split a comma-separated list into distinct, normalized, non-empty items. Null stays null."""
    return array_distinct(array_remove(transform(split(text, ","), fold), ""))
