"""Helpers for creating a Spark session for standalone runs and for running jobs concurrently.

No job depends on these settings for correctness, and none modifies the session it is given.
"""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid a sort when all partitions of one side fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Each task writes few monthly partitions, so it can keep their files open and skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Reuse generated code across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session; `settings` extend and override the default config."""
    config = {**DEFAULT_SPARK_CONFIG, **(settings or {})}
    return SparkSession.builder.appName("tillhouse").config(map=config).getOrCreate()


def run_concurrently(
    action: Callable[[Key, DataFrame], Result], dataframes: Mapping[Key, DataFrame]
) -> dict[Key, Result]:
    """Run an action on independent DataFrames concurrently so small jobs leave no executors idle.

    Jobs inherit the caller's job group. A failure is raised only after all jobs have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            key: pool.submit(
                inheritable_thread_target(df.sparkSession)(action), key, df
            )
            for key, df in dataframes.items()
        }
    return {key: future.result() for key, future in futures.items()}
