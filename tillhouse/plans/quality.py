"""Data quality queries for stored tables and incoming feeds."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import audits
from tillhouse.etl import fact
from tillhouse.etl.merging import upsert_catalog
from tillhouse.intake import resends
from tillhouse.intake.lines import ingest_lines
from tillhouse.plans.ingestion import LINE_FEED
from tillhouse.plans.inputs import Inputs, Source
from tillhouse.schemas import (
    CATALOG_TABLES,
    OPERATIONAL_TABLES,
    ORDER_LINES,
    SALES_FACT,
)
from tillhouse.sources.warehouse import Batch, Warehouse


def integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that violate each of the warehouse's ten integrity rules."""
    inputs = Inputs(spark, source)
    return audits.integrity_audit(*inputs.tables)


def enforce_primary_key(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the first line per id separately from its duplicates, and report any conflicts."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock(warehouse)
    resends.deduplicate_incoming_lines(warehouse, inputs.incoming_lines)
    return resends.resend_report(warehouse)


def lookup_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich every incoming line, valid or not, with its order and product attributes."""
    inputs = Inputs(spark, source)
    incoming_lines = inputs.incoming_lines.drop("entered_at")
    return fact.lookup_attributes(
        incoming_lines, inputs.headers, inputs.products, inputs.product_types
    )


def unknown_product_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report unknown product codes in stored lines and both feeds, with suggested corrections."""
    inputs = Inputs(spark, source)
    feeds = (inputs.incoming_lines, inputs.requests)
    return audits.unknown_product_report(inputs.lines, *feeds, inputs.products)


def order_id_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Report gaps in the order id sequence and the stored lines that reference the missing ids."""
    inputs = Inputs(spark, source)
    return audits.order_id_gaps(inputs.headers, inputs.lines)


def double_entered_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders that duplicate another order's lines within one minute."""
    inputs = Inputs(spark, source)
    return audits.double_entered_orders(inputs.headers, inputs.lines)


def refund_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each refund has a matching sale in the same order."""
    inputs = Inputs(spark, source)
    return audits.refund_audit(inputs.headers, inputs.lines, inputs.products)


def feed_lateness(spark: SparkSession, source: Source) -> DataFrame:
    """Count each feed's rows that arrive a minute, hour, day or week behind the latest event."""
    inputs = Inputs(spark, source)
    return audits.feed_lateness(inputs.incoming_lines, inputs.requests)


def fact_drift_audit(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    feed: str = LINE_FEED,
) -> DataFrame:
    """Ingest lines, upsert the catalog, then report where the fact table differs from a rebuild."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock(warehouse, *OPERATIONAL_TABLES, SALES_FACT)
    ingest_lines(warehouse, inputs.incoming_lines, Batch(feed))
    upsert_catalog(warehouse, inputs.deliveries(*CATALOG_TABLES))
    enriched_lines = fact.enrich_lines(
        *map(warehouse.read, (ORDER_LINES, *CATALOG_TABLES))
    )
    return audits.fact_drift(
        warehouse.read(SALES_FACT), fact.compute_current_fact(warehouse), enriched_lines
    )
