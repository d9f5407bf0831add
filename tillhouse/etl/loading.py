"""Load CSV deliveries into tables with primary keys.

Rows are deduplicated by key, keeping the first by file name and line number. All other data lines
are quarantined with their raw text, so loaded, rejected and skipped lines reconcile to the input.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.analytics.marts import publish_marts
from tillhouse.etl.fact import normalize_order_times, rebuild_fact
from tillhouse.intake.records import starting_over
from tillhouse.operators.keys import enforce_primary_key
from tillhouse.operators.reports import union_all
from tillhouse.schemas import (
    OPERATIONAL_TABLES,
    ORDER_HEADERS,
    ORDER_TABLES,
    SALES_FACT,
    Table,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.deliveries import POSITION_COLUMNS, get_dialect, parse_lines
from tillhouse.sources.scratch import stage
from tillhouse.sources.warehouse import Warehouse

Deliveries = Mapping[Table, DataFrame]

LOAD_REJECTS = Table(
    "load_rejects",
    "target_table STRING, file_name STRING, line_no BIGINT, reason STRING, "
    "kept_file_name STRING, kept_line_no BIGINT, line_text STRING",
    key=("target_table", *POSITION_COLUMNS),
)


class ValidatedDelivery(NamedTuple):
    """A delivery's valid rows, with their source positions, and its rejected rows."""

    loaded: DataFrame
    rejects: DataFrame


def get_rejects_table(table: Table) -> Table:
    """Return the quarantine table for rows rejected by the latest load of `table`."""
    return Table(f"{table.name}_rejects", LOAD_REJECTS.ddl, LOAD_REJECTS.key)


def parse_delivery(table: Table, delivery: DataFrame) -> DataFrame:
    """Parse data lines into the table's schema, keeping their source position and raw text."""
    return parse_lines(delivery, table.schema, get_dialect(table))


def sift_delivery(table: Table, delivery: DataFrame) -> ValidatedDelivery:
    """Parse a delivery once and split it into the first row per key and the rejected rows."""
    (key,) = table.key
    valid, rejected = enforce_primary_key(
        stage(parse_delivery(table, delivery)), key, POSITION_COLUMNS
    )
    if table == ORDER_HEADERS:
        valid = normalize_order_times(valid)
    reject_records = LOAD_REJECTS.conform(describe_rejects(rejected, table))
    return ValidatedDelivery(valid.drop("line_text"), reject_records)


def describe_rejects(rejected: DataFrame, table: Table) -> DataFrame:
    """Add the `LOAD_REJECTS` metadata columns to rows that violate the table's primary key."""
    kept_position = {f"kept_{name}": col(f"kept.{name}") for name in POSITION_COLUMNS}
    return rejected.withColumns({"target_table": lit(table.name), **kept_position})


def validate_deliveries(deliveries: Deliveries) -> dict[Table, ValidatedDelivery]:
    """Parse and validate multiple deliveries concurrently."""
    return run_concurrently(sift_delivery, deliveries)


def replace_tables(warehouse: Warehouse, changes: Mapping[Table, DataFrame]) -> None:
    """Overwrite tables. Replacing an order table also resets intake and rebuilds any existing fact.

    Earlier inserts are discarded with the old rows, so the same feeds can be ingested again.
    """
    if changes.keys().isdisjoint(ORDER_TABLES):
        return warehouse.replace(changes)
    has_fact = warehouse.holds(SALES_FACT)
    if has_fact:
        warehouse.require(
            *(table for table in OPERATIONAL_TABLES if table not in changes)
        )
    with starting_over(warehouse):
        warehouse.replace(changes)
        if has_fact:
            rebuild_fact(warehouse)


def load_tables(warehouse: Warehouse, deliveries: Deliveries) -> None:
    """Overwrite each table and its quarantine table from the corresponding delivery."""
    changes = {}
    for table, validated in validate_deliveries(deliveries).items():
        changes[get_rejects_table(table)] = validated.rejects
        changes[table] = validated.loaded
    replace_tables(warehouse, changes)


def quarantine_load_rejects(warehouse: Warehouse, deliveries: Deliveries) -> None:
    """Overwrite `load_rejects` with the rows a load would reject, without loading any data."""
    rejects = union_all(
        validated.rejects for validated in validate_deliveries(deliveries).values()
    )
    warehouse.replace({LOAD_REJECTS: rejects})


def rebuild_warehouse(warehouse: Warehouse, deliveries: Deliveries) -> None:
    """Rebuild the operational tables, sales fact and mart views from the four deliveries.

    Every step overwrites its output, so the job is safe to rerun after a failure at any point.
    Rows accepted or rejected by intake are discarded; other tables in the namespace are unaffected.
    """
    load_tables(warehouse, {table: deliveries[table] for table in OPERATIONAL_TABLES})
    if not warehouse.holds(SALES_FACT):
        rebuild_fact(warehouse)
    publish_marts(warehouse)


def rewrite_order_times(warehouse: Warehouse) -> None:
    """Normalize the stored header times. The old rows stay readable until the write completes."""
    warehouse.replace(
        {ORDER_HEADERS: normalize_order_times(warehouse.read(ORDER_HEADERS))}
    )
