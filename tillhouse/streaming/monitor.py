"""Order ingestion monitoring: request outcomes by sliding window, and unknown product codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, window
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.etl.summaries import upsert_summary
from tillhouse.functions.amounts import sum_or_zero
from tillhouse.intake.checks import ACCEPTED, OUTSIDE_HOURS, UNKNOWN_PRODUCT
from tillhouse.intake.orders import validate_requests
from tillhouse.operators.keys import find_new_rows, upsert
from tillhouse.schemas import ORDER_REQUESTS, PRODUCTS, Table
from tillhouse.sources.scratch import stage
from tillhouse.sources.warehouse import Batch, Warehouse
from tillhouse.streaming.batches import for_each_batch

REQUEST_WINDOWS = Table(
    "request_windows",
    "window_start TIMESTAMP_NTZ, requests BIGINT, unknown_products BIGINT, outside_hours BIGINT, "
    "accepted BIGINT, accepted_units BIGINT",
    key=("window_start",),
)
SEEN_REQUESTS = Table(
    "seen_requests", ORDER_REQUESTS.ddl, ORDER_REQUESTS.key, sorted_by="request_id"
)
UNKNOWN_CODES = Table(
    "unknown_codes",
    "product_id STRING, feed_lines BIGINT, units BIGINT, "
    "first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ",
    key=("product_id",),
)

WINDOW, SLIDE = "60 minutes", "15 minutes"


def count_requests_by_window(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Count already deduplicated requests by sliding window and outcome."""
    status = col("status")
    counts = (
        validate_requests(requests, products)
        .groupBy(window("requested_at", WINDOW, SLIDE))
        .agg(
            count("*").alias("requests"),
            count_if(status == UNKNOWN_PRODUCT).alias("unknown_products"),
            count_if(status == OUTSIDE_HOURS).alias("outside_hours"),
            count_if(status == ACCEPTED).alias("accepted"),
            sum_or_zero(when(status == ACCEPTED, col("quantity"))).alias(
                "accepted_units"
            ),
        )
    )
    return counts.select(
        col("window.start").alias("window_start"), *REQUEST_WINDOWS.values
    )


def stream_request_monitor(
    requests: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    feed: str = "request_monitor",
) -> DataStreamWriter:
    """Incrementally update `request_windows`, counting each request once, even if it arrives late.

    Duplicates can arrive arbitrarily late, so seen requests are stored in a table. Keeping them in
    streaming state would cause unbounded growth on the executors.
    """
    warehouse.require(PRODUCTS)

    def update_window_counts(batch_df: DataFrame, batch: Batch) -> None:
        def deduplicate_requests() -> DataFrame:
            return find_new_rows(
                batch_df.distinct(), warehouse.read(SEEN_REQUESTS), "request_id"
            )

        new_requests = warehouse.journal(SEEN_REQUESTS, batch, deduplicate_requests)
        increments = count_requests_by_window(new_requests, warehouse.read(PRODUCTS))
        upsert_summary(warehouse, REQUEST_WINDOWS, increments, batch)

    return for_each_batch(requests, feed, checkpoint, update_window_counts)


def stream_unknown_products(
    lines: DataFrame, warehouse: Warehouse, checkpoint: str, feed: str = "code_monitor"
) -> DataStreamWriter:
    """Incrementally update `unknown_codes` to promptly flag products missing from the catalogue.

    The state store holds one row per unknown code, and each micro-batch emits the changed rows.
    Resent lines are not deduplicated. The catalogue is read once, when the stream starts.
    """
    warehouse.require(PRODUCTS)

    def upsert_unknown_codes(updates: DataFrame, batch: Batch) -> None:
        merged = upsert(
            warehouse.read(UNKNOWN_CODES), stage(updates), UNKNOWN_CODES.key
        )
        warehouse.replace({UNKNOWN_CODES: merged}, batch)

    unknown_code_stats = (
        lines.join(warehouse.read(PRODUCTS), "product_id", "anti")
        .groupBy("product_id")
        .agg(
            count("*").alias("feed_lines"),
            sum_or_zero("quantity").alias("units"),
            F.min("entered_at").alias("first_seen"),
            F.max("entered_at").alias("last_seen"),
        )
    )
    return for_each_batch(
        unknown_code_stats, feed, checkpoint, upsert_unknown_codes
    ).outputMode("update")
