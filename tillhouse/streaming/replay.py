"""Run backfills by replaying stored rows through a streaming job.

Rows are written to a landing directory one slice at a time, and the job is restarted from its
checkpoint for each slice. Slicing is deterministic, so an interrupted replay is safe to rerun.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.reports import content_digest, union_all
from tillhouse.schemas import Table
from tillhouse.sources.deliveries import HEADER_LINE, POSITION_COLUMNS
from tillhouse.sources.scratch import scratch_path, stage
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import (
    ReplayCheckpoint,
    run_available_now,
    read_export_stream,
    read_parquet_stream,
)

DEFAULT_SLICE_COUNT = 3
BOUNDARY_SAMPLE_SIZE = 1000

StreamingJob = Callable[..., DataStreamWriter]


def split_by_key_range(
    df: DataFrame, key_col: str, num_slices: int = DEFAULT_SLICE_COUNT
) -> list[DataFrame]:
    """Split `df` into `num_slices` ascending key ranges with roughly equal row counts.

    The key must be non-null. Boundaries are deterministic: they are taken from a sample of the
    keys with the lowest hashes.
    """
    sample_rows = (
        df.select(key_col)
        .orderBy(xxhash64(key_col))
        .limit(BOUNDARY_SAMPLE_SIZE)
        .collect()
    )
    keys = sorted(row[key_col] for row in sample_rows) or [None]
    boundaries = [keys[len(keys) * i // num_slices] for i in range(1, num_slices)]
    lower_bounds = [lit(True), *(col(key_col) >= boundary for boundary in boundaries)]
    upper_bounds = [*(col(key_col) < boundary for boundary in boundaries), lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_bounds, upper_bounds)
    ]


def replay(
    job: StreamingJob,
    slices_by_table: Mapping[Table, Sequence[DataFrame]],
    warehouse: Warehouse,
) -> None:
    """Run `job(*streams, warehouse, checkpoint)` with one micro-batch per slice of the inputs."""
    spark = warehouse.spark
    indexed_slices = (enumerate(slices) for slices in slices_by_table.values())
    checkpoint = _create_replay_checkpoint(
        union_all(
            df.withColumn("slice", lit(i))
            for slices in indexed_slices
            for i, df in slices
        )
    )
    landing_dirs = {table: scratch_path(spark, "landing") for table in slices_by_table}
    for batch_slices in zip(*slices_by_table.values(), strict=True):
        for df, path in zip(batch_slices, landing_dirs.values()):
            df.write.mode("append").parquet(path)
        streams = (
            read_parquet_stream(spark, table, path)
            for table, path in landing_dirs.items()
        )
        run_available_now(job(*streams, warehouse, checkpoint))


def replay_exports(
    job: StreamingJob, delivery_df: DataFrame, warehouse: Warehouse
) -> None:
    """Restore an archived delivery as CSV files in name order, running `job` after each slice.

    Each file is written as part files, so a very large file is not handled by a single task.
    """
    spark = warehouse.spark
    checkpoint = _create_replay_checkpoint(delivery_df)
    landing_dir = scratch_path(spark, "landing")
    is_header = col("line_no") == HEADER_LINE
    header_text = F.max(when(is_header, col("line_text")).otherwise("")).alias(
        "line_text"
    )
    for headers_df in split_by_key_range(
        stage(delivery_df.groupBy("file_name").agg(header_text)), "file_name"
    ):
        data_lines_df = delivery_df.filter(~is_header).join(
            headers_df, "file_name", "semi"
        )
        (
            data_lines_df.unionByName(headers_df, allowMissingColumns=True)
            .orderBy(*POSITION_COLUMNS)
            .select("file_name", "line_text")
            .write.mode("append")
            .partitionBy("file_name")
            .text(landing_dir)
        )
        run_available_now(
            job(
                read_export_stream(spark, landing_dir, in_pieces=True),
                warehouse,
                checkpoint,
            )
        )


def _create_replay_checkpoint(df: DataFrame) -> ReplayCheckpoint:
    return ReplayCheckpoint(
        scratch_path(df.sparkSession, "checkpoint"), content_digest(df)
    )
