"""Data marts updated incrementally from a stream of order lines.

Each micro-batch is aggregated as a batch query and merged into a stored summary. This lets the
header join use adaptive query execution, which handles skewed orders but is disabled in stateful
streams, and it keeps the history in tables rather than in the executors' state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.analytics.marts import ranked_seasons
from tillhouse.etl.fact import normalize_order_times, sales_fact
from tillhouse.etl.summaries import upsert_summary
from tillhouse.functions.amounts import line_revenue, rounded_percent
from tillhouse.functions.clock import day_part, hour_of_day
from tillhouse.functions.dates import YEAR_MONTH, day_of_week, year_month
from tillhouse.operators.keys import semi_join_batch
from tillhouse.operators.reports import merge_summaries, money_as_double, union_all
from tillhouse.schemas import CATALOG_TABLES, ORDER_HEADERS, Table
from tillhouse.sources.scratch import stage
from tillhouse.sources.warehouse import Batch, Warehouse
from tillhouse.streaming.batches import for_each_batch

MONTHLY_TOTALS = Table(
    "monthly_totals",
    "order_year INT, order_month INT, line_count BIGINT, units BIGINT, "
    "total_revenue DECIMAL(38,2), keyword_units BIGINT",
    key=YEAR_MONTH,
)
SEASON_TOTALS = Table(
    "season_totals",
    "name STRING, season STRING, quantity BIGINT",
    key=("name", "season"),
)
BEST_SELLER_BOARD = Table(
    "best_seller_board",
    "product_name STRING, season STRING, sales_rank INT, total_quantity_sold BIGINT",
    key=("product_name", "season"),
)
_SLOT = "day_of_week INT, order_hour INT, time_period STRING"
SLOT_TOTALS = Table(
    "slot_totals",
    f"{_SLOT}, order_count BIGINT",
    key=("day_of_week", "order_hour", "time_period"),
)
ORDER_SLOTS = Table(
    "order_slots", f"order_id BIGINT, {_SLOT}", key=("order_id",), sorted_by="order_id"
)
# Counts of lines that have no header yet; a negative entry offsets them once the header arrives.
PENDING_LINES = Table(
    "waiting_lines", "order_id BIGINT, line_count BIGINT", sorted_by="order_id"
)


def stream_monthly_mart(
    lines: DataFrame, warehouse: Warehouse, checkpoint: str, feed: str = "monthly_mart"
) -> DataStreamWriter:
    """Incrementally update `monthly_totals`; read it with `read_monthly_mart`."""

    def update_monthly_totals(new_lines: DataFrame, batch: Batch) -> None:
        increments = (
            _build_sales_fact(warehouse, new_lines)
            .groupBy(*year_month())
            .agg(
                count("*").alias("line_count"),
                F.sum("quantity").alias("units"),
                F.sum(line_revenue()).alias("total_revenue"),
                F.sum(col("quantity") * col("has_keyword")).alias("keyword_units"),
            )
        )
        upsert_summary(warehouse, MONTHLY_TOTALS, increments, batch)

    return for_each_batch(lines, feed, checkpoint, update_monthly_totals)


def read_monthly_mart(warehouse: Warehouse) -> DataFrame:
    """Return the current line count, units, revenue and keyword share for each month."""
    totals = warehouse.read(MONTHLY_TOTALS)
    with_share = totals.withColumn(
        "pct_with", rounded_percent("keyword_units", "units")
    )
    return money_as_double(with_share.drop("keyword_units"))


def stream_seasonal_top_products(
    lines: DataFrame, warehouse: Warehouse, checkpoint: str, feed: str = "best_sellers"
) -> DataStreamWriter:
    """Refresh `best_seller_board` on each micro-batch.

    Totals are stored for all product names, so a product entering the ranking includes its
    earlier sales.
    """

    def refresh_rankings(new_lines: DataFrame, batch: Batch) -> None:
        upsert_summary(
            warehouse, SEASON_TOTALS, _build_sales_fact(warehouse, new_lines), batch
        )
        warehouse.replace(
            {BEST_SELLER_BOARD: ranked_seasons(warehouse.read(SEASON_TOTALS))}, batch
        )

    return for_each_batch(lines, feed, checkpoint, refresh_rankings)


def stream_busiest_times(
    headers: DataFrame,
    lines: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    feed: str = "busiest_times",
) -> DataStreamWriter:
    """Incrementally update `slot_totals` from headers and lines arriving separately, in any order.

    A stream-stream join without a watermark would keep both sides in state indefinitely. Instead,
    this stores only each header's time slot and a count of pending lines per order.
    """

    def update_slot_totals(batch_df: DataFrame, batch: Batch) -> None:
        is_line = col("line_count").isNotNull()
        new_headers = batch_df.filter(~is_line)
        warehouse.append({ORDER_SLOTS: _derive_time_slots(new_headers)}, batch)
        new_lines = PENDING_LINES.conform(batch_df.filter(is_line))
        pending_lines = semi_join_batch(
            warehouse.read(PENDING_LINES), new_headers, "order_id"
        )
        line_counts = merge_summaries(
            [pending_lines.withColumn("waited", col("line_count")), new_lines],
            ["order_id"],
        )
        slots = semi_join_batch(warehouse.read(ORDER_SLOTS), batch_df, "order_id")
        joined_counts = stage(line_counts.join(slots, "order_id", "left"))
        has_header = col("time_period").isNotNull()
        increments = joined_counts.filter(has_header).withColumnRenamed(
            "line_count", "order_count"
        )
        # Update the totals before clearing pending lines, so a failure in between loses no data.
        upsert_summary(warehouse, SLOT_TOTALS, increments, batch)
        pending_delta = when(has_header, -col("waited")).otherwise(col("line_count"))
        pending_updates = joined_counts.withColumn("line_count", pending_delta).dropna(
            subset="line_count"
        )
        warehouse.append({PENDING_LINES: pending_updates}, batch)

    line_increments = lines.select("order_id", lit(1).alias("line_count")).dropna()
    return for_each_batch(
        union_all([headers, line_increments]), feed, checkpoint, update_slot_totals
    )


def get_pending_orders(warehouse: Warehouse) -> DataFrame:
    """Return the orders whose header has not arrived yet, with their pending `line_count`."""
    return merge_summaries([warehouse.read(PENDING_LINES)], ["order_id"]).filter(
        col("line_count") > 0
    )


def _build_sales_fact(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    warehouse.require(ORDER_HEADERS, *CATALOG_TABLES)
    headers = semi_join_batch(warehouse.read(ORDER_HEADERS), lines, "order_id")
    return sales_fact(headers, lines, *map(warehouse.read, CATALOG_TABLES))


def _derive_time_slots(headers: DataFrame) -> DataFrame:
    return normalize_order_times(headers).select(
        "order_id",
        day_of_week(),
        hour_of_day("order_time").alias("order_hour"),
        day_part("order_time").alias("time_period"),
    )
