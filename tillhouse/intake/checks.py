"""Validation rules and error handling for incoming order lines."""

import datetime as dt
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, localtimestamp, to_date

from tillhouse.functions.clock import in_working_hours, time_of_day
from tillhouse.functions.conditions import as_column
from tillhouse.operators.keys import DUPLICATE_KEY, NULL_KEY, split_by_existence

ACCEPTED = "accepted"
UNKNOWN_PRODUCT = "unknown_product"
OUTSIDE_HOURS = "outside_hours"

# In order of precedence: a line is rejected with the first reason that applies.
REJECT_REASONS = (NULL_KEY, UNKNOWN_PRODUCT, DUPLICATE_KEY, OUTSIDE_HOURS)

OnError = Literal["quarantine", "raise"]
TimestampLike = dt.datetime | Column | str | None


class Violations(NamedTuple):
    """The number of rows that violate a rule and the position of the first violation."""

    rows: int
    first: int | None


class BatchRejectedError(Exception):
    """Raised when an all-or-nothing batch fails validation. The call writes none of its rows."""

    def __init__(self, violations: dict[str, Violations]):
        self.violations = violations
        counts = ", ".join(
            f"{reason}: {stats.rows}" for reason, stats in violations.items()
        )
        super().__init__(f"The batch was refused ({counts}).")


def resolve_timestamp(now: TimestampLike = None) -> Column:
    """Resolve a datetime or column to a timestamp without time zone, defaulting to the current time."""
    if now is None:
        return localtimestamp()
    if isinstance(now, dt.datetime):
        return lit(now.isoformat()).cast("timestamp_ntz")
    return as_column(now)


def with_order_timestamp(df: DataFrame, now: TimestampLike = None) -> DataFrame:
    """Set `order_date` and `order_time` from a timestamp, defaulting to the current time."""
    timestamp = resolve_timestamp(now)
    return df.withColumns(
        {"order_date": to_date(timestamp), "order_time": time_of_day(timestamp)}
    )


def validate_products(
    new_lines: DataFrame, products: DataFrame, on_error: OnError = "quarantine"
) -> tuple[DataFrame, DataFrame]:
    """Split lines into those with a known `product_id` and rejected rows with a `reason`."""
    matched, unmatched = split_by_existence(new_lines, products, "product_id")
    return matched, _reject_rows(unmatched, UNKNOWN_PRODUCT, on_error)


def validate_working_hours(
    lines: DataFrame, on_error: OnError = "quarantine"
) -> tuple[DataFrame, DataFrame]:
    """Split lines into those with an `order_time` within working hours and rejected rows."""
    in_hours = in_working_hours("order_time")
    off_hours_lines = lines.filter(~in_hours)
    return lines.filter(in_hours), _reject_rows(
        off_hours_lines, OUTSIDE_HOURS, on_error
    )


def should_raise(on_error: OnError) -> bool:
    """Return whether a violation should fail the whole batch instead of being quarantined."""
    if on_error not in ("quarantine", "raise"):
        raise ValueError(f"on_error must be 'quarantine' or 'raise', not {on_error!r}.")
    return on_error == "raise"


def raise_if_rejected(rejected: DataFrame, position_column: str | None = None) -> None:
    """Raise `BatchRejectedError` if any rows were rejected. Collects only one row per reason."""
    first_position = F.min(position_column) if position_column else lit(None)
    violations = rejected.groupBy("reason").agg(count("*"), first_position).collect()
    if violations:
        raise BatchRejectedError(
            {reason: Violations(*stats) for reason, *stats in sorted(violations)}
        )


def _reject_rows(df: DataFrame, reason: str, on_error: OnError) -> DataFrame:
    rejected = df.withColumn("reason", lit(reason))
    if should_raise(on_error):
        raise_if_rejected(rejected)
    return rejected
