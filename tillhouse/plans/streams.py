"""Queries that replay source tables through a streaming job and return its stored output.

Each replay is applied to a warehouse once, and a replay with different rows is rejected. For
continuous input, start the job from `streaming`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.analytics.marts import publish_marts
from tillhouse.intake.checks import ACCEPTED
from tillhouse.intake.lines import VALIDATION_RESULT_COLUMNS
from tillhouse.intake.records import LINE_JOURNAL, LOAD_LOG, REQUEST_JOURNAL
from tillhouse.operators.keys import prefilter_by_batch
from tillhouse.operators.reports import union_all
from tillhouse.plans.inputs import Inputs, Source
from tillhouse.schemas import (
    CATALOG_TABLES,
    INCOMING_LINES,
    OPERATIONAL_TABLES,
    ORDER_HEADERS,
    ORDER_LINES,
    ORDER_REQUESTS,
    ORDER_TABLES,
    PRODUCTS,
    SALES_FACT,
    Table,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import exports, intake, kitchen, marts, monitor
from tillhouse.streaming.replay import replay, replay_exports, split_by_key_range


def stream_ingest(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest incoming lines as a stream and return the updated price mart."""
    return _ingest_as_stream(Inputs(spark, source), warehouse).read_view(
        "price_quantity"
    )


def stream_ingest_lines(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest incoming lines as a stream and return validation results joined with fact columns."""
    warehouse = _ingest_as_stream(Inputs(spark, source), warehouse)
    fact_columns = ["price", "season", "has_keyword"]
    results_df = warehouse.read_feed(LINE_JOURNAL, intake.LINE_STREAM)
    prefiltered_df = prefilter_by_batch(
        warehouse.read(SALES_FACT), results_df, "line_id"
    )
    fact_df = prefiltered_df.select(
        "line_id", lit(ACCEPTED).alias("status"), *fact_columns
    )
    return results_df.join(fact_df, ["line_id", "status"], "left").select(
        *VALIDATION_RESULT_COLUMNS, *fact_columns
    )


def stream_add_orders(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create orders with consecutive IDs from a request stream and return validation results."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock_to_change(warehouse, *ORDER_TABLES, PRODUCTS)
    replay(
        intake.stream_add_orders,
        _split_tables_by_key(inputs, ORDER_REQUESTS),
        warehouse,
    )
    return warehouse.read_feed(REQUEST_JOURNAL, intake.REQUEST_STREAM).drop(
        "requested_at"
    )


def stream_combined_intake(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream lines and requests into one warehouse and return the outcome of each record."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock(warehouse, *OPERATIONAL_TABLES, SALES_FACT)
    publish_marts(warehouse)
    feeds = _split_tables_by_key(inputs, INCOMING_LINES, ORDER_REQUESTS)
    replay(intake.stream_combined_intake, feeds, warehouse)
    outcome_columns = ("status", *ORDER_LINES.columns, *ORDER_HEADERS.values)
    journals = zip(
        feeds,
        (LINE_JOURNAL, REQUEST_JOURNAL),
        intake.get_combined_feed_names(intake.COMBINED),
    )
    return union_all(
        warehouse.read_feed(journal, feed_name).select(
            lit(feed.name).alias("feed"),
            col(*feed.key).alias("position"),
            *outcome_columns
        )
        for feed, journal, feed_name in journals
    )


def stream_load_line_files(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load order line exports as they arrive in a folder and return the load log."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock(warehouse)
    replay_exports(
        exports.stream_load_line_files, inputs.delivery(ORDER_LINES), warehouse
    )
    return warehouse.read_feed(LOAD_LOG, exports.LINE_FILES)


def stream_monthly_mart(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return monthly revenue and olive share, updated from the order line stream."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock(warehouse, ORDER_HEADERS, *CATALOG_TABLES)
    replay(
        marts.stream_monthly_mart, _split_tables_by_key(inputs, ORDER_LINES), warehouse
    )
    return marts.read_monthly_mart(warehouse)


def stream_seasonal_top_products(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the five best sellers by season, updated from the order line stream."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock(warehouse, ORDER_HEADERS, *CATALOG_TABLES)
    replay(
        marts.stream_seasonal_top_products,
        _split_tables_by_key(inputs, ORDER_LINES),
        warehouse,
    )
    return warehouse.read(marts.BEST_SELLER_BOARD)


def stream_busiest_times(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return line counts by weekday and hour, updated from separate header and line streams."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock(warehouse)
    replay(
        marts.stream_busiest_times,
        _split_tables_by_key(inputs, *ORDER_TABLES),
        warehouse,
    )
    return warehouse.read(marts.SLOT_TOTALS)


def stream_request_monitor(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return request counts and rejections by reason for each one-hour sliding window."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock(warehouse, PRODUCTS)
    replay(
        monitor.stream_request_monitor,
        _split_tables_by_key(inputs, ORDER_REQUESTS),
        warehouse,
    )
    return warehouse.read(monitor.REQUEST_WINDOWS)


def stream_unknown_products(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return how often and when each unknown product code appeared in the incoming line stream."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock(warehouse, PRODUCTS)
    replay(
        monitor.stream_unknown_products,
        _split_tables_by_key(inputs, INCOMING_LINES),
        warehouse,
    )
    return warehouse.read(monitor.UNKNOWN_CODES)


def stream_order_rounds(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each order's kitchen rounds, built from the incoming line stream."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock(warehouse)
    replay(
        kitchen.stream_order_rounds,
        _split_tables_by_key(inputs, INCOMING_LINES),
        warehouse,
    )
    return warehouse.read_view(kitchen.KITCHEN_ROUNDS)


def _split_tables_by_key(
    inputs: Inputs, *tables: Table
) -> dict[Table, list[DataFrame]]:
    return {
        table: split_by_key_range(inputs.read(table), *table.key) for table in tables
    }


def _ingest_as_stream(inputs: Inputs, warehouse: Warehouse | None) -> Warehouse:
    warehouse = inputs.stock(warehouse, *OPERATIONAL_TABLES, SALES_FACT)
    publish_marts(warehouse)
    replay(
        intake.stream_ingest, _split_tables_by_key(inputs, INCOMING_LINES), warehouse
    )
    return warehouse
