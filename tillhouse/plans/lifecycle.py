"""Queries that orchestrate multiple jobs to update, rebuild or vacuum a warehouse."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from tillhouse.etl import corrections, merging
from tillhouse.etl.fact import rebuild_fact
from tillhouse.etl.summaries import SOURCE_SEPARATOR, SOURCE_MONTHS, refresh_summary
from tillhouse.functions.amounts import keyword_units, line_revenue
from tillhouse.intake import lines, orders
from tillhouse.intake.posting import filter_accepted
from tillhouse.intake.records import LINE_QUARANTINE, REQUEST_QUARANTINE
from tillhouse.operators.reports import content_digest, money_as_double, union_all
from tillhouse.plans import ingestion, streams, warehousing
from tillhouse.plans.inputs import Inputs, Source
from tillhouse.schemas import (
    CATALOG_TABLES,
    OPERATIONAL_TABLES,
    ORDER_HEADERS,
    ORDER_LINES,
    ORDER_TABLES,
    SALES_FACT,
    Table,
)
from tillhouse.sources.warehouse import Batch, Warehouse


def update_warehouse(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    feed: str = "update",
) -> DataFrame:
    """Ingest exports, lines, catalog updates and requests; return the summary by source.

    After each job, every line with a header has one fact row and the summary matches the fact.
    Reuse `feed` to resume an interrupted run; new lines or requests need a new name.
    """
    inputs = Inputs(spark, source)
    exports = inputs.deliveries(*ORDER_TABLES)
    catalog_updates = inputs.deliveries(*CATALOG_TABLES)
    incoming_lines = inputs.incoming_lines
    requests = inputs.requests
    warehouse = inputs.stock(warehouse, *OPERATIONAL_TABLES, SALES_FACT)
    refresh_summary(warehouse, SOURCE_MONTHS)
    lines_batch, requests_batch = (
        Batch(job + SOURCE_SEPARATOR + feed) for job in ("lines", "requests")
    )
    # Merges are not journaled, so the batch is identified by content hashes of the exports.
    merge_batch = Batch(
        "_".join(
            [f"exports{SOURCE_SEPARATOR}{feed}", *map(content_digest, exports.values())]
        )
    )

    def backfill_orphans(new_headers: DataFrame, batch: Batch) -> None:
        corrections.adopt_orphan_lines(
            warehouse, new_headers, Batch(f"{batch.feed}_orphans")
        )

    if not warehouse.has_taken(SALES_FACT, merge_batch):
        merging.merge_order_exports(warehouse, exports)
        corrections.backfill_missing_fact_rows(warehouse, merge_batch)
    validation_results = lines.ingest_lines(warehouse, incoming_lines, lines_batch)
    backfill_orphans(validation_results.filter("created_header"), lines_batch)
    merging.upsert_catalog(warehouse, catalog_updates)
    retry_batch = lines.get_retry_batch(warehouse)
    backfill_orphans(
        lines.replay_quarantined_lines(warehouse, retry_batch).filter("created_header"),
        retry_batch,
    )
    backfill_orphans(
        filter_accepted(orders.add_orders(warehouse, requests, requests_batch)),
        requests_batch,
    )
    return money_as_double(warehouse.read(SOURCE_MONTHS))


def rebuild_after_intake(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild and ingest both feeds, then repeat in reverse feed order; return totals per stage."""
    warehouse = Inputs(spark, source).stock(warehouse)
    rebuild = warehousing.rebuild_warehouse
    ingest_jobs = (ingestion.ingest_lines, ingestion.add_orders)
    stage_totals = []
    for stage_number, job in enumerate(
        (rebuild, *ingest_jobs, rebuild, *reversed(ingest_jobs)), start=1
    ):
        result = job(spark, source, warehouse)
        accepted_rows = result.limit(0) if job is rebuild else filter_accepted(result)
        stage_totals.append(
            _stored_totals(warehouse, accepted_rows).select(
                lit(stage_number).alias("stage"), "*"
            )
        )
    return union_all(stage_totals)


def reclaim_replaced_data(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream in lines, upsert the catalog, rebuild the fact table, then vacuum obsolete data."""
    inputs = Inputs(spark, source)
    catalog_updates = inputs.deliveries(*CATALOG_TABLES)
    warehouse = inputs.stock(warehouse)
    streams.stream_ingest(spark, source, warehouse)
    merging.upsert_catalog(warehouse, catalog_updates)
    rebuild_fact(warehouse)
    build_report = partial(_storage_report, warehouse, warehouse.reclaim())
    return union_all(map(build_report, (*OPERATIONAL_TABLES, SALES_FACT)))


def _stored_totals(warehouse: Warehouse, accepted_rows: DataFrame) -> DataFrame:
    """Return a single-row snapshot of the table totals, unaffected by later writes."""

    def count_rows(name: str) -> Column:
        return count("*").alias(name)

    def max_or_zero(key: str) -> Column:
        return zeroifnull(F.max(key)).alias(f"max_{key}")

    aggregates = [
        accepted_rows.agg(count_rows("accepted")),
        union_all(map(warehouse.read, (LINE_QUARANTINE, REQUEST_QUARANTINE))).agg(
            count_rows("quarantined")
        ),
        warehouse.read(ORDER_HEADERS).agg(
            count_rows("stored_headers"), max_or_zero("order_id")
        ),
        warehouse.read(ORDER_LINES).agg(
            count_rows("stored_lines"), max_or_zero("line_id")
        ),
        warehouse.read(SALES_FACT).agg(
            count_rows("fact_rows"),
            F.sum(keyword_units()).alias("keyword_units"),
            F.sum(line_revenue()).cast("double").alias("total_revenue"),
        ),
    ]
    count_cols = [df.columns[0] for df in aggregates]
    other_cols = [c for df in aggregates for c in df.columns[1:]]
    return union_all(aggregates).agg(
        *(F.max(name).alias(name) for name in count_cols + other_cols)
    )


def _storage_report(
    warehouse: Warehouse, freed: dict[str, int], table: Table
) -> DataFrame:
    revenue = F.sum(line_revenue()) if table == SALES_FACT else lit(None)
    return warehouse.read(table).agg(
        lit(table.name).alias("table_name"),
        count("*").alias("row_count"),
        lit(warehouse.rows_in_files(table)).cast("bigint").alias("rows_in_files"),
        revenue.cast("double").alias("total_revenue"),
        lit(freed[table.name]).cast("bigint").alias("freed_bytes"),
    )
