"""Validate a batch of lines as if they were inserted sequentially in arrival order.

Statuses are derived from two aggregations: the first accepted line of each new order, and the
first valid line for each duplicated line ID. The feed is staged with its lookup results from the
existing tables, and skewed line and order IDs are salted in every join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tillhouse.etl.fact import ORDER_ATTRIBUTES, normalize_order_times
from tillhouse.functions.clock import in_working_hours
from tillhouse.intake.checks import (
    ACCEPTED,
    OUTSIDE_HOURS,
    UNKNOWN_PRODUCT,
    with_order_timestamp,
)
from tillhouse.intake.records import LINE_JOURNAL
from tillhouse.operators.keys import (
    DUPLICATE_KEY,
    NULL_KEY,
    BatchKeys,
    first_per_key,
    with_exists_flag,
)
from tillhouse.schemas import INCOMING_LINES
from tillhouse.sources.scratch import release, restage, stage

_CANDIDATE_COLUMNS = (
    "line_id",
    "arrival_id",
    "place",
    "order_id",
    "header",
    "is_new",
    "in_hours",
)


def validate_lines(
    incoming: DataFrame, headers: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Assign a `status` to each incoming line and add the order date and time to accepted lines.

    A line is rejected if either ID is null, its product is unknown, its line ID is already stored
    or used by an earlier accepted line, or its order time is outside working hours. Rejected lines
    therefore do not affect other lines. Lines of an existing order use its header's date and time,
    however late they arrive. A new order's first accepted line creates its header (`created_header`).
    """
    line_keys, order_keys = (
        BatchKeys(incoming, key, "arrival_id") for key in ("line_id", "order_id")
    )
    with_product_flag = with_exists_flag(incoming, products, "product_id", "listed")
    existing_headers = normalize_order_times(order_keys.look_up(headers)).select(
        "order_id", struct(*ORDER_ATTRIBUTES).alias("stored")
    )
    with_conflict_flag = line_keys.attach_flag(
        with_product_flag, _find_conflicting_ids(line_keys, lines), "taken"
    )
    checked = stage(
        _apply_row_checks(
            order_keys.attach(with_conflict_flag, order_keys.measured(existing_headers))
        )
    )

    pending = checked.filter(isnull("status"))
    duplicates, unique_lines = (
        pending.filter(col("contested") == x).select(*_CANDIDATE_COLUMNS)
        for x in (True, False)
    )
    deduplicated = _resolve_duplicate_ids(duplicates, unique_lines, order_keys)
    kept_positions = deduplicated.select("line_id", col("place").alias("winner"))
    resolved = line_keys.attach(
        checked.filter("contested"), kept_positions
    ).unionByName(checked.filter("NOT contested"), allowMissingColumns=True)
    return LINE_JOURNAL.conform(
        _with_final_status(
            order_keys.attach(
                resolved, _find_first_order_lines(unique_lines, deduplicated)
            )
        )
    )


def _find_conflicting_ids(line_keys: BatchKeys, lines: DataFrame) -> DataFrame:
    """Return line IDs that are duplicated within the batch or already stored (`taken`)."""
    existing_ids = line_keys.look_up(lines).select("line_id", lit(True).alias("taken"))
    duplicate_ids = line_keys.repeated().withColumn("taken", lit(False))
    return (
        existing_ids.union(duplicate_ids)
        .groupBy("line_id")
        .agg(bool_or("taken").alias("taken"))
    )


def _apply_row_checks(lines: DataFrame) -> DataFrame:
    """Apply row-level checks and add `place`, an arrival sort key that breaks ties across feeds."""
    status = (
        when(isnull("line_id") | isnull("order_id"), NULL_KEY)
        .when(~col("listed"), UNKNOWN_PRODUCT)
        .when(col("taken"), DUPLICATE_KEY)
    )
    header = coalesce("stored", struct(*ORDER_ATTRIBUTES))
    return with_order_timestamp(lines, "entered_at").select(
        *INCOMING_LINES.columns,
        status.alias("status"),
        struct("arrival_id", monotonically_increasing_id().alias("tie")).alias("place"),
        isnotnull("taken").alias("contested"),
        header.alias("header"),
        isnull("stored").alias("is_new"),
        in_working_hours(header["order_time"]).alias("in_hours"),
    )


def _find_first_order_lines(
    unique_lines: DataFrame, deduplicated: DataFrame
) -> DataFrame:
    """Return each new order's first line within working hours after deduplication, as `opener`."""
    candidates = unique_lines.unionByName(deduplicated).filter("is_new AND in_hours")
    return candidates.groupBy("order_id").agg(
        F.min(struct("place", "header")).alias("opener")
    )


def _resolve_duplicate_ids(
    duplicates: DataFrame, unique_lines: DataFrame, order_keys: BatchKeys
) -> DataFrame:
    """Deduplicate by line ID, keeping the first valid line.

    An off-hours line of a new order is valid only if an earlier line created that order. It can
    then displace a later line with the same ID that would have created another order. Each status
    depends only on earlier lines, so recomputing the first lines of the affected orders until they
    converge gives an exact result. A second iteration is rarely needed.
    """
    in_hours_lines = duplicates.filter("in_hours")
    off_hours_lines = duplicates.filter("is_new AND NOT in_hours")
    deduplicated = first_per_key(in_hours_lines, "line_id", ["place"])
    if off_hours_lines.isEmpty():
        return stage(deduplicated)

    first_lines = stage(
        _find_first_order_lines(unique_lines, deduplicated).join(
            off_hours_lines, "order_id", "semi"
        )
    )
    while True:
        valid_off_hours = (
            order_keys.attach(off_hours_lines, first_lines)
            .filter("place > opener.place")
            .drop("opener")
        )
        candidates = in_hours_lines.unionByName(valid_off_hours)
        deduplicated = restage(
            first_per_key(candidates, "line_id", ["place"]), deduplicated
        )
        new_first_lines = _find_first_order_lines(unique_lines, deduplicated).join(
            off_hours_lines, "order_id", "semi"
        )
        if (
            first_lines.union(new_first_lines)
            .groupBy(*first_lines.columns)
            .count()
            .filter("count = 1")
            .isEmpty()
        ):
            release(first_lines)
            return deduplicated
        first_lines = restage(new_first_lines, first_lines)


def _with_final_status(lines: DataFrame) -> DataFrame:
    position = col("place")
    is_accepted = col("status") == ACCEPTED
    is_after_first_line = position > col("opener.place")
    header = when(is_after_first_line, col("opener.header")).otherwise(col("header"))
    status = (
        when(position > col("winner"), DUPLICATE_KEY)
        .when(col("in_hours") | is_after_first_line, ACCEPTED)
        .otherwise(OUTSIDE_HOURS)
    )
    return lines.withColumn("status", coalesce("status", status)).withColumns(
        {
            "created_header": position.eqNullSafe(col("opener.place")),
            **{name: when(is_accepted, header[name]) for name in ORDER_ATTRIBUTES},
        }
    )
