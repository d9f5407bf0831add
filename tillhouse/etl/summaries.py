"""Summary tables that are maintained incrementally, without rescanning processed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_date, substring_index, when

from tillhouse.functions.amounts import keyword_units, line_revenue
from tillhouse.functions.dates import YEAR_MONTH, month_key_from_date, year_month
from tillhouse.operators.keys import INSERTED, UNCHANGED, UPDATED
from tillhouse.operators.reports import (
    merge_summaries,
    money_as_double,
    subtotals_by_price,
)
from tillhouse.schemas import SALES_FACT, Table
from tillhouse.sources.warehouse import Batch, Warehouse

CATEGORY_MONTHS = Table(
    "category_months",
    "order_year INT, order_month INT, category STRING, "
    "line_count BIGINT, units BIGINT, total_revenue DECIMAL(38,2)",
    key=(*YEAR_MONTH, "category"),
)
SOURCE_MONTHS = Table(
    "source_months",
    "order_year INT, order_month INT, category STRING, source STRING, "
    "line_count BIGINT, units BIGINT, keyword_units BIGINT, total_revenue DECIMAL(38,2)",
    key=(*YEAR_MONTH, "category", "source"),
)
FACT_SUMMARIES = (CATEGORY_MONTHS, SOURCE_MONTHS)

# A fact row's source is its feed name up to this separator, or `initial` for bulk-loaded rows.
SOURCE_SEPARATOR = "__"


def upsert_summary(
    warehouse: Warehouse, table: Table, increments: DataFrame, batch: Batch
) -> None:
    """Upsert a batch's totals into a summary table whose non-key columns are all additive.

    Existing keys are incremented and new keys are inserted. Each batch is applied only once.
    """
    merged = merge_summaries(
        [warehouse.read(table), table.conform(increments)], table.key
    )
    warehouse.replace({table: merged}, batch)


def summarise(fact: DataFrame, summary: Table) -> DataFrame:
    """Aggregate fact rows for one of `FACT_SUMMARIES`. Grouping by source requires `load_feed`."""
    group_keys = [
        *year_month(),
        "category",
        *([_source()] if "source" in summary.key else []),
    ]
    totals = (
        subtotals_by_price(fact, *group_keys, "has_keyword")
        .groupBy(*summary.key)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum(keyword_units()).alias("keyword_units"),
            F.sum(line_revenue()).alias("total_revenue"),
        )
    )
    return summary.conform(totals)


def refresh_summary(warehouse: Warehouse, summary: Table) -> None:
    """Create a summary of the sales fact table, or incrementally apply all pending changes.

    Appended rows are added even if they arrive late; rewritten months are recomputed.
    """

    def apply_changes(
        fact_rows: DataFrame, rewritten_months: list[int] | None
    ) -> DataFrame:
        if rewritten_months is None:
            return summarise(fact_rows, summary)
        month_key = month_key_from_date(make_date(*YEAR_MONTH, lit(1)))
        retained = warehouse.read(summary).filter(~month_key.isin(rewritten_months))
        return merge_summaries([retained, summarise(fact_rows, summary)], summary.key)

    warehouse.follow(summary, SALES_FACT, apply_changes)


def refresh_summaries(warehouse: Warehouse) -> None:
    """Refresh all existing summary tables. Every job that modifies the fact calls this last."""
    for summary in filter(warehouse.holds, FACT_SUMMARIES):
        refresh_summary(warehouse, summary)


def monthly_mart_report(warehouse: Warehouse, added_fact_rows: DataFrame) -> DataFrame:
    """Return the monthly category summary with a batch's `added_lines` and each row's `outcome`."""
    key = CATEGORY_MONTHS.key
    increments = summarise(added_fact_rows, CATEGORY_MONTHS)
    added_counts = increments.select(*key, col("line_count").alias("added_lines"))
    outcome = (
        when(col("added_lines") == 0, UNCHANGED)
        .when(col("added_lines") == col("line_count"), INSERTED)
        .otherwise(UPDATED)
    )
    return money_as_double(
        merge_summaries([warehouse.read(CATEGORY_MONTHS), added_counts], key)
        .fillna(0, ["added_lines"])
        .select(*key, "line_count", "added_lines", "units", "total_revenue")
        .withColumn("outcome", outcome)
    )


def _source() -> Column:
    feed_prefix = substring_index("load_feed", SOURCE_SEPARATOR, 1)
    return coalesce(feed_prefix, lit("initial")).alias("source")
