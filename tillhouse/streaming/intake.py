"""Streaming ingestion of order lines and requests, using the same rules as the batch jobs."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.intake.lines import ingest_lines
from tillhouse.intake.orders import add_orders
from tillhouse.operators.reports import union_all
from tillhouse.schemas import INCOMING_LINES, ORDER_REQUESTS
from tillhouse.sources.warehouse import Batch, Warehouse
from tillhouse.streaming.batches import for_each_batch

# When tills also send their own ids, warehouse-assigned ids start here to avoid collisions.
MIN_ASSIGNED_ID = 10**15

LINE_STREAM = "line_stream"
REQUEST_STREAM = "request_stream"
COMBINED = "combined"


def stream_ingest(
    lines: DataFrame, warehouse: Warehouse, checkpoint: str, feed: str = LINE_STREAM
) -> DataStreamWriter:
    """Ingest a stream of lines, updating headers, lines, the fact table and its mart views.

    If lines arrive in `arrival_id` order, the result is independent of micro-batch boundaries.
    """
    return for_each_batch(lines, feed, checkpoint, partial(ingest_lines, warehouse))


def stream_add_orders(
    requests: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    feed: str = REQUEST_STREAM,
) -> DataStreamWriter:
    """Create orders from requests exactly once, continuing the id sequence across batches."""
    return for_each_batch(requests, feed, checkpoint, partial(add_orders, warehouse))


def stream_combined_intake(
    lines: DataFrame,
    requests: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    feed: str = COMBINED,
    lowest_id: int = MIN_ASSIGNED_ID,
) -> DataStreamWriter:
    """Ingest the line and request feeds in a single streaming query.

    Two queries would race for keys, so the feeds are unioned, and each micro-batch inserts its
    lines before assigning ids to its requests. Assigned ids start at `lowest_id`, because
    continuing from the tills' latest id would collide with the ids they send next.
    """

    def ingest_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_lines = INCOMING_LINES.conform(
            batch_df.filter(col("arrival_id").isNotNull())
        )
        new_requests = ORDER_REQUESTS.conform(
            batch_df.filter(col("request_id").isNotNull())
        )
        line_feed, request_feed = get_combined_feed_names(feed)
        ingest_lines(warehouse, new_lines, replace(batch, feed=line_feed))
        add_orders(
            warehouse, new_requests, replace(batch, feed=request_feed), lowest_id
        )

    return for_each_batch(union_all([lines, requests]), feed, checkpoint, ingest_batch)


def get_combined_feed_names(feed: str) -> tuple[str, str]:
    """Return the line and request feed names for a combined feed."""
    return f"{feed}_lines", f"{feed}_requests"
