"""Record a batch's validation results and write its rows to the warehouse tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.etl.fact import build_fact_rows
from tillhouse.etl.summaries import refresh_summaries
from tillhouse.intake.checks import ACCEPTED, OnError, should_raise, raise_if_rejected
from tillhouse.intake.records import require_batches_complete
from tillhouse.schemas import (
    CATALOG_TABLES,
    OPERATIONAL_TABLES,
    ORDER_HEADERS,
    ORDER_LINES,
    PRODUCTS,
    SALES_FACT,
    Table,
)
from tillhouse.sources.scratch import stage
from tillhouse.sources.warehouse import (
    Batch,
    BatchConflictError,
    Warehouse,
    cluster_by_month,
)


def record_validation_results(
    warehouse: Warehouse,
    journal: Table,
    batch: Batch,
    input_rows: DataFrame,
    validate: Callable[[], DataFrame],
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Validate a batch once and return the results stored in the journal.

    Before any table is written, this raises `TableNotFoundError` if a required table is missing
    and, with `on_error="raise"`, `BatchRejectedError` if any row is rejected. When a batch is
    rerun, the journal must already contain all `input_rows`, so that none is silently dropped.
    """

    def run_validation() -> DataFrame:
        require_batches_complete(warehouse)
        if not should_raise(on_error):
            return validate()
        results = stage(validate())
        raise_if_rejected(filter_rejected(results), *journal.key)
        return results

    warehouse.require(
        *(OPERATIONAL_TABLES if warehouse.holds(SALES_FACT) else [PRODUCTS])
    )
    if warehouse.has_taken(journal, batch):
        journaled_rows = warehouse.read_feed(journal, batch.feed).select(
            *input_rows.columns
        )
        if not input_rows.distinct().subtract(journaled_rows).isEmpty():
            raise BatchConflictError(
                f"{batch} or a later one was stored with other rows."
            )
        if should_raise(on_error):
            stored_results = warehouse.read_feed(journal, batch.feed, batch.number)
            raise_if_rejected(filter_rejected(stored_results), *journal.key)
    return warehouse.journal(journal, batch, run_validation)


def filter_accepted(results: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return results.filter(col("status") == ACCEPTED)


def filter_rejected(results: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with `status` renamed to `reason`."""
    return results.filter(col("status") != ACCEPTED).withColumnRenamed(
        "status", "reason"
    )


def post(
    warehouse: Warehouse,
    results: DataFrame,
    batch: Batch,
    also: Mapping[Table, DataFrame],
) -> None:
    """Append to the tables in `also`, then append accepted rows to the order and fact tables.

    The fact table is written only if it exists. The commit order (headers, lines, fact) ensures
    readers never see a line without its header or a fact row without its line. The marts read
    only the fact table, so a batch appears in them atomically.
    """
    lines = filter_accepted(results)
    changes = {
        **also,
        ORDER_HEADERS: lines.filter("created_header"),
        ORDER_LINES: lines,
    }
    if warehouse.holds(SALES_FACT):
        catalog = map(warehouse.read, CATALOG_TABLES)
        changes[SALES_FACT] = build_fact_rows(
            cluster_by_month(lines, SALES_FACT, probe=lines), *catalog
        )
    warehouse.append(changes, batch)
    refresh_summaries(warehouse)
