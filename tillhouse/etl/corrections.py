"""Fact table corrections and backfills that write only to the affected months."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from tillhouse.etl.fact import (
    build_fact_rows,
    build_clustered_fact,
    normalize_order_times,
)
from tillhouse.etl.summaries import refresh_summaries
from tillhouse.functions.amounts import line_revenue
from tillhouse.functions.conditions import is_distinct_from
from tillhouse.functions.dates import (
    YEAR_MONTH,
    to_month_key,
    month_key_from_date,
    year_month,
)
from tillhouse.intake.records import require_batches_complete
from tillhouse.operators.joins import join_order_lines
from tillhouse.operators.keys import (
    find_unmatched_rows,
    semi_join_batch,
    prefilter_by_batch,
)
from tillhouse.operators.reports import merge_summaries, filter_month, money_as_double
from tillhouse.schemas import (
    CATALOG_TABLES,
    OPERATIONAL_TABLES,
    ORDER_HEADERS,
    ORDER_LINES,
    ORDER_TABLES,
    SALES_FACT,
)
from tillhouse.sources.scratch import stage
from tillhouse.sources.warehouse import Batch, Warehouse, cluster_by_month


def rebuild_fact_month(warehouse: Warehouse, month: int, year: int) -> DataFrame:
    """Rebuild one month of the fact table from the operational tables.

    Returns, for every month, its line count before and after and its revenue afterwards.
    """
    if not 1 <= month <= 12:
        raise ValueError(f"There is no month {month}.")
    warehouse.require(*OPERATIONAL_TABLES)
    require_batches_complete(warehouse)
    fact_before = warehouse.read(SALES_FACT)
    headers = stage(filter_month(warehouse.read(ORDER_HEADERS), month, year))
    lines = prefilter_by_batch(warehouse.read(ORDER_LINES), headers, "order_id")
    rebuilt = build_clustered_fact(headers, lines, *map(warehouse.read, CATALOG_TABLES))
    warehouse.replace({SALES_FACT: rebuilt}, months=[to_month_key(month, year)])
    refresh_summaries(warehouse)

    old_totals = fact_before.groupBy(*year_month()).agg(
        count("*").alias("lines_before")
    )
    new_totals = (
        warehouse.read(SALES_FACT)
        .groupBy(*year_month())
        .agg(
            count("*").alias("lines_after"),
            F.sum(line_revenue()).alias("total_revenue"),
        )
    )
    report = merge_summaries([old_totals, new_totals], YEAR_MONTH).fillna(
        0, ["lines_before", "lines_after"]
    )
    return money_as_double(report)


def restate_fact_prices(
    warehouse: Warehouse, price_list: DataFrame, since: dt.date
) -> DataFrame:
    """Update fact rows dated on or after `since` to their product's listed price, if it has one.

    Returns, for every month, how many lines changed and the revenue before and after.
    """
    prices = stage(price_list.select("product_id", col("price").alias("listed_price")))

    def apply_new_prices(df: DataFrame) -> DataFrame:
        return _with_new_price(df, prices, since).withColumn("price", col("new_price"))

    fact_before = warehouse.read(SALES_FACT)
    first_month = to_month_key(since.month, since.year)
    months = [month for month in warehouse.months(SALES_FACT) if month >= first_month]
    warehouse.rewrite(SALES_FACT, months, apply_new_prices)
    refresh_summaries(warehouse)

    old_totals = (
        _with_new_price(fact_before, prices, since)
        .groupBy(*year_month())
        .agg(
            count("*").alias("line_count"),
            count_if(is_distinct_from("price", "new_price")).alias("changed_lines"),
            F.sum(line_revenue()).alias("revenue_before"),
        )
    )
    fact_after = warehouse.read(SALES_FACT)
    new_totals = fact_after.groupBy(*year_month()).agg(
        F.sum(line_revenue()).alias("revenue_after")
    )
    return money_as_double(merge_summaries([old_totals, new_totals], YEAR_MONTH))


def adopt_orphan_lines(
    warehouse: Warehouse, new_headers: DataFrame, batch: Batch
) -> DataFrame:
    """Append and return fact rows for stored orphan lines that match late-arriving `new_headers`.

    Intake loads only the lines in its own batch, so these would be missing until the next rebuild.
    """
    headers = stage(normalize_order_times(ORDER_HEADERS.conform(new_headers)))
    candidate_lines = prefilter_by_batch(
        warehouse.read(ORDER_LINES), headers, "order_id"
    )
    months = headers.select(month_key_from_date("order_date")).distinct().collect()
    existing_fact = warehouse.read(SALES_FACT, [month for (month,) in months])
    missing_lines = stage(
        find_unmatched_rows(candidate_lines, existing_fact, "line_id")
    )
    orphan_lines = stage(join_order_lines(headers, missing_lines))
    _append_to_fact(warehouse, orphan_lines, batch, probe=orphan_lines)
    return warehouse.read_feed(SALES_FACT, batch.feed, batch.number)


def backfill_missing_fact_rows(warehouse: Warehouse, batch: Batch) -> None:
    """Append the missing fact rows for all stored lines that have a header, e.g. after a merge."""
    existing_ids = warehouse.read(SALES_FACT).select("line_id")
    missing_lines = stage(
        find_unmatched_rows(warehouse.read(ORDER_LINES), existing_ids, "line_id")
    )
    headers = normalize_order_times(
        semi_join_batch(warehouse.read(ORDER_HEADERS), missing_lines, "order_id")
    )
    _append_to_fact(
        warehouse, join_order_lines(headers, missing_lines), batch, probe=missing_lines
    )


def _append_to_fact(
    warehouse: Warehouse, dated_lines: DataFrame, batch: Batch, probe: DataFrame
) -> None:
    warehouse.require(*OPERATIONAL_TABLES)
    if not warehouse.has_taken(SALES_FACT, batch):
        require_batches_complete(warehouse)
    lines = cluster_by_month(dated_lines, SALES_FACT, probe)
    warehouse.append(
        {SALES_FACT: build_fact_rows(lines, *map(warehouse.read, CATALOG_TABLES))},
        batch,
    )
    refresh_summaries(warehouse)


def _with_new_price(fact: DataFrame, prices: DataFrame, since: dt.date) -> DataFrame:
    listed_price = when(col("order_date") >= since, col("listed_price"))
    fact_with_prices = fact.join(prices, "product_id", "left")
    return fact_with_prices.withColumn("new_price", coalesce(listed_price, "price"))
