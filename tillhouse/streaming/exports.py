"""Streaming ingestion of order line exports, with a per-file load log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.etl.loading import parse_delivery
from tillhouse.functions.amounts import sum_or_zero
from tillhouse.intake.records import (
    EXPORT_QUARANTINE,
    LOAD_LOG,
    require_batches_complete,
)
from tillhouse.operators.keys import (
    DUPLICATE_KEY,
    NULL_KEY,
    mark_key_violations,
    semi_join_batch,
)
from tillhouse.schemas import ORDER_LINES
from tillhouse.sources.deliveries import POSITION_COLUMNS, add_line_numbers
from tillhouse.sources.scratch import stage
from tillhouse.sources.warehouse import Batch, Warehouse
from tillhouse.streaming.batches import for_each_batch

LINE_FILES = "line_files"


def stream_load_line_files(
    exports: DataFrame, warehouse: Warehouse, checkpoint: str, feed: str = LINE_FILES
) -> DataStreamWriter:
    """Append lines with new keys from `read_export_stream` and quarantine the rest."""

    def load_batch(batch_df: DataFrame, batch: Batch) -> None:
        require_batches_complete(warehouse)
        parsed_lines = stage(parse_delivery(ORDER_LINES, add_line_numbers(batch_df)))
        existing_lines = semi_join_batch(
            warehouse.read(ORDER_LINES), parsed_lines, "line_id"
        )
        flagged_lines = stage(
            mark_key_violations(
                parsed_lines, "line_id", POSITION_COLUMNS, stored=existing_lines
            )
        )
        # Publish the lines last so that a retried batch is never deduplicated against its own rows.
        changes = {
            EXPORT_QUARANTINE: flagged_lines.filter(col("reason").isNotNull()),
            LOAD_LOG: _build_load_log_entries(flagged_lines),
            ORDER_LINES: flagged_lines.filter(col("reason").isNull()),
        }
        warehouse.append(changes, batch)

    return for_each_batch(exports, feed, checkpoint, load_batch)


def _build_load_log_entries(flagged_lines: DataFrame) -> DataFrame:
    reason = col("reason")
    return flagged_lines.groupBy("file_name").agg(
        count("*").alias("data_lines"),
        count_if(reason == NULL_KEY).alias("null_keys"),
        count_if(reason == DUPLICATE_KEY).alias("duplicate_keys"),
        count_if(reason.isNull()).alias("loaded_lines"),
        sum_or_zero(when(reason.isNull(), col("quantity"))).alias("loaded_units"),
    )
