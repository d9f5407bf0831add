"""Ingest order lines that already have line and order ids."""

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.etl.fact import ORDER_ATTRIBUTES
from tillhouse.etl.summaries import SOURCE_SEPARATOR
from tillhouse.intake import checks
from tillhouse.intake.checks import UNKNOWN_PRODUCT
from tillhouse.intake.judging import validate_lines
from tillhouse.intake.posting import filter_rejected, post, record_validation_results
from tillhouse.intake.records import (
    LINE_JOURNAL,
    LINE_QUARANTINE,
    require_batches_complete,
)
from tillhouse.operators.keys import find_new_rows
from tillhouse.operators.reports import content_digest
from tillhouse.schemas import INCOMING_LINES, ORDER_HEADERS, ORDER_TABLES, PRODUCTS
from tillhouse.sources.scratch import stage
from tillhouse.sources.warehouse import Batch, Warehouse

VALIDATION_RESULT_COLUMNS = (
    "arrival_id",
    "line_id",
    "order_id",
    "status",
    "created_header",
    *ORDER_ATTRIBUTES,
)

_RETRY_PREFIX = f"retry{SOURCE_SEPARATOR}"


def ingest_lines(
    warehouse: Warehouse,
    incoming: DataFrame,
    batch: Batch,
    on_error: checks.OnError = "quarantine",
) -> DataFrame:
    """Insert a batch of lines, update the fact table if it exists, and return validation results.

    Rejected lines go to `line_quarantine`. With `on_error="raise"`, any rejected line raises
    `BatchRejectedError` before any table is written. Rerunning a batch is idempotent.
    """
    results = _validate_and_record_lines(warehouse, incoming, batch, on_error)
    post(warehouse, results, batch, also={LINE_QUARANTINE: filter_rejected(results)})
    return results


def get_retry_batch(warehouse: Warehouse) -> Batch:
    """Return the batch for a quarantine replay, which changes whenever products or feeds change."""
    feeds = sorted(
        (batch.feed, batch.number)
        for batch in warehouse.latest_batches(LINE_JOURNAL)
        if not batch.feed.startswith(_RETRY_PREFIX)
    )
    state_key = f"{content_digest(warehouse.read(PRODUCTS))} {feeds}"
    return Batch(_RETRY_PREFIX + sha256(state_key.encode()).hexdigest()[:16])


def replay_quarantined_lines(
    warehouse: Warehouse, batch: Batch | None = None
) -> DataFrame:
    """Reprocess lines rejected for an unknown product and return the new validation results.

    Lines that still fail stay quarantined with their latest reason. By default each catalog
    version gets its own replay batch, and rerunning that batch is idempotent.
    """
    batch = batch or get_retry_batch(warehouse)
    quarantine = warehouse.read(LINE_QUARANTINE)
    is_retryable = col("reason") == UNKNOWN_PRODUCT
    results = _validate_and_record_lines(
        warehouse, quarantine.filter(is_retryable), batch, "quarantine"
    )
    remaining = quarantine.filter(~is_retryable).unionByName(
        LINE_QUARANTINE.conform(filter_rejected(results))
    )
    warehouse.replace({LINE_QUARANTINE: remaining}, batch)
    post(warehouse, results, batch, also={})
    return results


def build_missing_headers(
    new_lines: DataFrame, headers: DataFrame, now: checks.TimestampLike = "entered_at"
) -> DataFrame:
    """Build each missing order header, with `line_count`, using the order's earliest timestamp."""
    orders = (
        new_lines.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min(checks.resolve_timestamp(now)).alias("opened_at"),
            count("*").alias("line_count"),
        )
    )
    new_headers = checks.with_order_timestamp(
        find_new_rows(orders, headers, "order_id"), "opened_at"
    )
    return new_headers.select(*ORDER_HEADERS.columns, "line_count")


def backfill_orders(
    warehouse: Warehouse, new_lines: DataFrame, now: checks.TimestampLike = "entered_at"
) -> DataFrame:
    """Insert and return the missing headers referenced by `new_lines`, without validating them."""
    require_batches_complete(warehouse)
    new_headers = stage(
        build_missing_headers(new_lines, warehouse.read(ORDER_HEADERS), now)
    )
    warehouse.append({ORDER_HEADERS: new_headers})
    return new_headers


def _validate_and_record_lines(
    warehouse: Warehouse, incoming: DataFrame, batch: Batch, on_error: checks.OnError
) -> DataFrame:
    input_rows = INCOMING_LINES.conform(incoming)

    def validate() -> DataFrame:
        return validate_lines(
            input_rows, *map(warehouse.read, (*ORDER_TABLES, PRODUCTS))
        )

    return record_validation_results(
        warehouse, LINE_JOURNAL, batch, input_rows, validate, on_error
    )
