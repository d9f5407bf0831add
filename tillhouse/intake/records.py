"""Journal, load log and quarantine tables that track ingestion into the order tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from tillhouse.schemas import (
    INCOMING_LINES,
    ORDER_LINES,
    ORDER_REQUESTS,
    ORDER_TABLES,
    SALES_FACT,
    Table,
)
from tillhouse.sources.warehouse import Batch, Warehouse

# Validation results for every row received since the last reload. Keys are unique within a feed.
LINE_JOURNAL = Table(
    "line_journal",
    f"{INCOMING_LINES.ddl}, status STRING, created_header BOOLEAN, "
    "order_date DATE, order_time STRING",
    key=("arrival_id",),
)
REQUEST_JOURNAL = Table(
    "request_journal",
    "request_id BIGINT, status STRING, order_id BIGINT, line_id BIGINT, order_date DATE, "
    "order_time STRING, product_id STRING, quantity INT, requested_at TIMESTAMP_NTZ",
    key=("request_id",),
    sorted_by="request_id",
)
LOAD_LOG = Table(
    "load_log",
    "file_name STRING, data_lines BIGINT, null_keys BIGINT, duplicate_keys BIGINT, "
    "loaded_lines BIGINT, loaded_units BIGINT",
    key=("file_name",),
)
LINE_QUARANTINE = Table("line_quarantine", f"{INCOMING_LINES.ddl}, reason STRING")
REQUEST_QUARANTINE = Table("request_quarantine", f"{ORDER_REQUESTS.ddl}, reason STRING")
EXPORT_QUARANTINE = Table(
    "export_quarantine",
    "file_name STRING, line_no BIGINT, reason STRING, line_text STRING",
)

# Sentinel batch that stays in the line journal while the order tables are being replaced.
_RELOAD_BATCH = Batch("unfinished_reload")


class IncompleteBatchError(Exception):
    """An earlier batch or reload did not complete and must be rerun first."""


def conflicts_of(table: Table) -> Table:
    """Return the quarantine table for exported rows that conflict with rows stored in `table`."""
    return Table(
        f"{table.name}_conflicts", f"file_name STRING, line_no BIGINT, {table.ddl}"
    )


def require_batches_complete(warehouse: Warehouse) -> None:
    """Raise `IncompleteBatchError` if a reload or a journaled batch is only partially written.

    Otherwise a new batch could reuse keys that were allocated but have not been written yet.
    """
    journaled_batches = warehouse.latest_batches(
        LINE_JOURNAL
    ) | warehouse.latest_batches(REQUEST_JOURNAL)
    if _RELOAD_BATCH in journaled_batches:
        raise IncompleteBatchError("Run the reload of the order tables again first.")
    final_table = SALES_FACT if warehouse.holds(SALES_FACT) else ORDER_LINES
    incomplete_batches = journaled_batches - warehouse.latest_batches(final_table)
    if incomplete_batches:
        raise IncompleteBatchError(f"Run {incomplete_batches.pop()} again first.")


@contextmanager
def starting_over(warehouse: Warehouse) -> Iterator[None]:
    """Reset the ingestion state for a block that replaces the order tables.

    The journals, load log, quarantines and feed progress are cleared because they describe the
    rows being replaced. No batch can be validated until the block completes successfully.
    """
    if any(map(warehouse.holds, ORDER_TABLES)):
        warehouse.clear(LINE_JOURNAL, mark=_RELOAD_BATCH)
        quarantines = (LINE_QUARANTINE, REQUEST_QUARANTINE, EXPORT_QUARANTINE)
        audit_tables = (
            REQUEST_JOURNAL,
            LOAD_LOG,
            *quarantines,
            *map(conflicts_of, ORDER_TABLES),
        )
        for table in filter(warehouse.holds, audit_tables):
            warehouse.clear(table)
        for table in filter(warehouse.holds, (*ORDER_TABLES, SALES_FACT)):
            warehouse.forget_feeds(table)
    yield
    if warehouse.holds(LINE_JOURNAL):
        warehouse.clear(LINE_JOURNAL)
