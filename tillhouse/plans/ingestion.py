"""Queries that ingest source feeds into the warehouse, one batch per feed.

`feed` is the batch name, and reruns under the same name are idempotent. Each new delivery
needs a unique name and is rejected if it reuses an existing one.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, struct

from tillhouse.etl import corrections, summaries
from tillhouse.etl.merging import upsert_catalog
from tillhouse.functions.draws import SEED
from tillhouse.intake import lines, orders
from tillhouse.intake.checks import REJECT_REASONS, BatchRejectedError, Violations
from tillhouse.intake.posting import filter_accepted
from tillhouse.operators.keys import semi_join_batch
from tillhouse.plans.inputs import Inputs, Source
from tillhouse.schemas import (
    OPERATIONAL_TABLES,
    ORDER_HEADERS,
    ORDER_LINES,
    ORDER_TABLES,
    PRODUCTS,
    SALES_FACT,
    Table,
)
from tillhouse.sources.warehouse import Batch, Warehouse

LINE_FEED = "incoming_lines"
TEST_ORDER_CLOCK = dt.datetime(2016, 1, 2, 12, 0, 0)


def add_orders(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    feed: str = "requests",
) -> DataFrame:
    """Create a single-line order per request using the next ids; return the validation results."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock(warehouse, *OPERATIONAL_TABLES, SALES_FACT)
    return orders.add_orders(warehouse, inputs.requests, Batch(feed)).drop(
        "requested_at"
    )


def generate_orders(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    feed: str = "test_orders",
    count: int | None = None,
    seed: int = SEED,
    now: dt.datetime = TEST_ORDER_CLOCK,
) -> DataFrame:
    """Insert and return random test orders; `count` defaults to the source's header count."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock_to_change(warehouse, *ORDER_TABLES, PRODUCTS)
    count = inputs.headers.count() if count is None else count
    validation_results = orders.generate_orders(warehouse, count, feed, seed, now)
    return filter_accepted(validation_results).drop(
        "request_id", "status", "requested_at"
    )


def ingest_lines(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    feed: str = LINE_FEED,
) -> DataFrame:
    """Insert incoming lines that pass the integrity checks; return every validation result."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock_to_change(warehouse, *ORDER_TABLES, PRODUCTS)
    return lines.ingest_lines(warehouse, inputs.incoming_lines, Batch(feed)).select(
        *lines.VALIDATION_RESULT_COLUMNS
    )


def ingest_lines_strict(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    feed: str = LINE_FEED,
) -> DataFrame:
    """Insert the incoming lines only if all are valid; return the violations per rule."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock_to_change(warehouse, *ORDER_TABLES, PRODUCTS)
    try:
        lines.ingest_lines(
            warehouse, inputs.incoming_lines, Batch(feed), on_error="raise"
        )
    except BatchRejectedError as error:
        return _violation_report(warehouse, error.violations)
    return _violation_report(warehouse, {})


def maintain_sales_fact(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    feed: str = LINE_FEED,
) -> DataFrame:
    """Append the accepted incoming lines to the fact table and return the full table."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock(warehouse, *OPERATIONAL_TABLES, SALES_FACT)
    lines.ingest_lines(warehouse, inputs.incoming_lines, Batch(feed))
    return warehouse.read(SALES_FACT)


def adopt_orphan_lines(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    feed: str = LINE_FEED,
) -> DataFrame:
    """Ingest lines, then backfill and return fact rows for orphan lines that now have a header."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock(warehouse, *OPERATIONAL_TABLES, SALES_FACT)
    new_headers = lines.ingest_lines(
        warehouse, inputs.incoming_lines, Batch(feed)
    ).filter("created_header")
    backfilled_rows = corrections.adopt_orphan_lines(
        warehouse, new_headers, Batch(f"{feed}_orphans")
    )
    return backfilled_rows.drop("arrival_id")


def refresh_monthly_mart(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    feed: str = LINE_FEED,
) -> DataFrame:
    """Merge the accepted incoming lines into the stored summary by month and category."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock(warehouse, *OPERATIONAL_TABLES, SALES_FACT)
    summaries.refresh_summary(warehouse, summaries.CATEGORY_MONTHS)
    new_lines = filter_accepted(
        lines.ingest_lines(warehouse, inputs.incoming_lines, Batch(feed))
    )
    new_fact_rows = semi_join_batch(warehouse.read(SALES_FACT), new_lines, "line_id")
    return summaries.monthly_mart_report(warehouse, new_fact_rows)


def backfill_orders(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create and return the missing headers for orders referenced by incoming lines."""
    inputs = Inputs(spark, source)
    return lines.backfill_orders(
        inputs.stock(warehouse, ORDER_HEADERS), inputs.incoming_lines
    )


def replay_quarantined_lines(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    feed: str = LINE_FEED,
) -> DataFrame:
    """Ingest lines, upsert the product list, then retry lines quarantined for unknown products."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock_to_change(warehouse, *ORDER_TABLES, PRODUCTS)
    lines.ingest_lines(warehouse, inputs.incoming_lines, Batch(feed))
    upsert_catalog(warehouse, inputs.deliveries(PRODUCTS))
    return lines.replay_quarantined_lines(warehouse).select(
        *lines.VALIDATION_RESULT_COLUMNS
    )


def _violation_report(
    warehouse: Warehouse, violations: dict[str, Violations]
) -> DataFrame:
    def build_violation_struct(reason: str) -> Column:
        rule_violations = violations.get(reason, Violations(0, None))
        return struct(
            lit(reason).alias("reason"),
            lit(rule_violations.rows).cast("bigint").alias("violations"),
            lit(rule_violations.first).cast("bigint").alias("first_arrival_id"),
        )

    def count_rows(table: Table) -> Column:
        return warehouse.read(table).agg(F.count("*")).scalar()

    return warehouse.spark.tvf.inline(
        array(*map(build_violation_struct, REJECT_REASONS))
    ).withColumns(
        {
            "committed": lit(not violations),
            "stored_headers": count_rows(ORDER_HEADERS),
            "stored_lines": count_rows(ORDER_LINES),
        }
    )
