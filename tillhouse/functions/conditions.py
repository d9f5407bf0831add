"""Null-safe conditions and comparisons."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a `Column`. An existing `Column` is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def conditional_value(condition: Column, if_true: object, if_false: object) -> Column:
    """Return `if_true` where the condition is true and `if_false` where it is false or null."""
    return when(condition, if_true).otherwise(if_false)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return conditional_value(condition, 1, 0)


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return whether two values differ, using a null-safe comparison."""
    return ~as_column(left).eqNullSafe(as_column(right))


def differs_from_struct(struct_name: str, columns: Iterable[str]) -> Column:
    """Return whether any of `columns` differs from the matching field of the named struct."""
    return reduce(
        or_, (is_distinct_from(name, f"{struct_name}.{name}") for name in columns)
    )
