"""Sessionize order lines into kitchen rounds: lines of one order entered close together in time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lit, window
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.keys import first_per_key, semi_join_batch, find_new_rows
from tillhouse.schemas import Table
from tillhouse.sources.scratch import stage
from tillhouse.sources.warehouse import Batch, Warehouse
from tillhouse.streaming.batches import for_each_batch

KITCHEN_LINES = Table(
    "kitchen_lines",
    "line_id BIGINT, order_id BIGINT, quantity INT, entered_at TIMESTAMP_NTZ",
    key=("line_id",),
    sorted_by="line_id",
)
KITCHEN_LEDGER = Table(
    "kitchen_ledger",
    "order_id BIGINT, round_start TIMESTAMP_NTZ, round_end TIMESTAMP_NTZ, "
    "line_count BIGINT, units BIGINT, withdrawn BOOLEAN",
    sorted_by="order_id",
)
KITCHEN_ROUNDS = "kitchen_rounds"

# A kitchen round changes only by gaining lines, so these columns uniquely identify each version.
_VERSION_COLUMNS = ["order_id", "round_start", "line_count"]

_CURRENT_ROUNDS_SQL = f"""
    SELECT order_id, round_start, round_end, line_count, units
    FROM (SELECT * FROM {{ledger}} WHERE NOT withdrawn)
    ANTI JOIN (SELECT * FROM {{ledger}} WHERE withdrawn) USING ({", ".join(_VERSION_COLUMNS)})
"""

# A gap longer than this between consecutive lines of an order starts a new kitchen round.
SESSION_GAP = "10 minutes"


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each order's kitchen round intervals that are at most `SESSION_GAP` apart.

    Intervals starting in the same tumbling window of that length always belong together and are
    pre-aggregated before the shuffle. This bounds each order's window partition by its time span
    rather than its line count.
    """
    aggregations = [
        F.min("round_start").alias("round_start"),
        F.max("round_end").alias("round_end"),
        F.sum("line_count").alias("line_count"),
        F.sum("units").alias("units"),
    ]
    order_window = Window.partitionBy("order_id").orderBy("round_start")
    latest_end = F.max("round_end").over(
        order_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("round_start") > latest_end + expr(f"INTERVAL {SESSION_GAP}")
    return (
        intervals.groupBy("order_id", window("round_start", SESSION_GAP))
        .agg(*aggregations)
        .withColumn("after_pause", is_new_session)
        .withColumn("pauses", count_if("after_pause").over(order_window))
        .groupBy("order_id", "pauses")
        .agg(*aggregations)
        .drop("pauses")
    )


def stream_order_rounds(
    lines: DataFrame, warehouse: Warehouse, checkpoint: str, feed: str = "kitchen"
) -> DataStreamWriter:
    """Incrementally update `kitchen_rounds`. A late line may extend an existing round or merge two.

    Lines are deduplicated by line id, keeping the first arrival. Lines with a null line id or
    order id are ignored.

    A batch updates a round by writing a retraction and the new version in one append to
    `kitchen_ledger`, so only changed rounds are written, however late the lines arrive.
    """

    def update_rounds(batch_df: DataFrame, batch: Batch) -> None:
        def deduplicate_lines() -> DataFrame:
            first_arrivals = first_per_key(
                batch_df.dropna(subset="order_id"), "line_id", ["arrival_id"]
            )
            return find_new_rows(
                first_arrivals, warehouse.read(KITCHEN_LINES), "line_id"
            )

        new_lines = warehouse.journal(KITCHEN_LINES, batch, deduplicate_lines)
        ledger_entries = semi_join_batch(
            warehouse.read(KITCHEN_LEDGER), new_lines, "order_id"
        )
        existing_rounds = stage(
            warehouse.spark.sql(_CURRENT_ROUNDS_SQL, ledger=ledger_entries)
        )
        updated_rounds = merge_intervals(
            existing_rounds.unionByName(_lines_to_intervals(new_lines))
        )
        warehouse.append(
            {KITCHEN_LEDGER: _build_ledger_entries(existing_rounds, updated_rounds)},
            batch,
        )
        ledger_name = warehouse.qualified(KITCHEN_LEDGER.name)
        warehouse.publish_view(
            KITCHEN_ROUNDS, _CURRENT_ROUNDS_SQL.format(ledger=ledger_name)
        )

    return for_each_batch(lines, feed, checkpoint, update_rounds)


def _lines_to_intervals(lines: DataFrame) -> DataFrame:
    intervals = lines.select("order_id", "entered_at", "entered_at", lit(1), "quantity")
    return intervals.toDF("order_id", "round_start", "round_end", "line_count", "units")


def _build_ledger_entries(
    existing_rounds: DataFrame, updated_rounds: DataFrame
) -> DataFrame:
    """Return the symmetric difference of the rounds, flagging superseded ones as `withdrawn`."""
    return (
        existing_rounds.withColumn("withdrawn", lit(True))
        .unionByName(updated_rounds.withColumn("withdrawn", lit(False)))
        .groupBy(*existing_rounds.columns)
        .agg(bool_or("withdrawn").alias("withdrawn"), count("*").alias("sides"))
        .filter(col("sides") == 1)
    )
