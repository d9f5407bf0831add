"""Deduplicate resent lines within a feed, without reading the stored order tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.functions.conditions import differs_from_struct
from tillhouse.operators.keys import DUPLICATE_KEY, enforce_primary_key
from tillhouse.operators.reports import union_all
from tillhouse.schemas import INCOMING_LINES, ORDER_LINES, Table
from tillhouse.sources.warehouse import Warehouse

KEPT = "kept"

KEPT_LINES = Table("kept_lines", INCOMING_LINES.ddl, key=("line_id",))
REJECTED_LINES = Table(
    "rejected_lines",
    f"{INCOMING_LINES.ddl}, reason STRING, kept_arrival_id BIGINT, conflicting BOOLEAN",
    key=("arrival_id",),
)


def deduplicate_incoming_lines(warehouse: Warehouse, incoming: DataFrame) -> None:
    """Overwrite `kept_lines` with the first arrival per line id and `rejected_lines` with the rest.

    A duplicate is `conflicting` if its order, product or quantity differs from the kept line's.
    """
    deduplicated, rejected = enforce_primary_key(
        incoming, "line_id", ["arrival_id"], ORDER_LINES.values
    )
    is_conflicting = (col("reason") == DUPLICATE_KEY) & differs_from_struct(
        "kept", ORDER_LINES.values
    )
    audit_columns = {
        "kept_arrival_id": col("kept.arrival_id"),
        "conflicting": is_conflicting,
    }
    warehouse.replace(
        {KEPT_LINES: deduplicated, REJECTED_LINES: rejected.withColumns(audit_columns)}
    )


def resend_report(warehouse: Warehouse) -> DataFrame:
    """Return every kept and rejected line with its status and the arrival kept for its line id."""
    kept_audit_columns = {
        "reason": lit(KEPT),
        "kept_arrival_id": col("arrival_id"),
        "conflicting": lit(False),
    }
    line_dfs = [
        warehouse.read(KEPT_LINES).withColumns(kept_audit_columns),
        warehouse.read(REJECTED_LINES),
    ]
    return union_all(line_dfs).select(
        "arrival_id",
        "line_id",
        col("reason").alias("status"),
        "kept_arrival_id",
        "conflicting",
    )
