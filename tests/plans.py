"""Helpers for inspecting a job's physical plans and execution metrics."""

import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.warehouse import Warehouse

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs and unpartitioned windows.
_UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|windowspecdefinition\((?:[^ ,]+ (?:ASC|DESC)|specifiedwindowframe)"
)


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan once an action has run on `rows`."""
    explain = rows.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(rows._jdf.queryExecution(), "formatted")


def last_executed_plan(spark: SparkSession) -> str:
    """Return the final AQE plan tree of the session's latest query or write."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    last_execution = (
        spark._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    return last_execution.physicalPlanDescription().split("== Initial Plan ==")[0]


def rows_scanned(rows: DataFrame) -> int:
    """Return the number of rows read by the Parquet scans of a collected DataFrame."""
    return _sum_plan_metric(rows, "Scan parquet", "numOutputRows")


def rows_shuffled(rows: DataFrame) -> int:
    """Return the number of shuffle records written for a collected DataFrame."""
    return _sum_plan_metric(rows, "Exchange", "shuffleRecordsWritten")


def bytes_shuffled(rows: DataFrame) -> int:
    """Return the uncompressed shuffle size in bytes for a collected DataFrame."""
    return _sum_plan_metric(rows, "Exchange", "dataSize")


def rows_shuffled_by_job(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and return the number of shuffle records written across all its stages."""
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {stage_id for job_info in job_infos for stage_id in job_info.stageIds}
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteRecords() for stage_id in stage_ids
    )


def _sum_plan_metric(rows: DataFrame, node_prefix: str, metric: str) -> int:
    stack = [rows._jdf.queryExecution().executedPlan().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName().startswith(node_prefix):
            total += node.metrics().apply(metric).value()
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return total


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list, filled on exit with the plan of each DataFrame written or collected."""
    df_class = type(spark.range(0))
    recorded_dfs = []
    plans = []
    write = df_class.write.fget
    collect = df_class.collect
    warehouse_write = Warehouse._write

    def record(rows: DataFrame) -> DataFrame:
        recorded_dfs.append(rows)
        return rows

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(lambda rows: write(record(rows))))
        patch.setattr(df_class, "collect", lambda rows: collect(record(rows)))
        patch.setattr(
            Warehouse,
            "_write",
            lambda w, t, rows, load: warehouse_write(w, t, record(rows), load),
        )
        yield plans
    with ThreadPoolExecutor() as pool:
        plans.extend(pool.map(plan_of, recorded_dfs))


@contextmanager
def only_scalable_plans(spark: SparkSession) -> Iterator[None]:
    """Fail if any DataFrame written or collected in the block uses an unscalable operator."""
    with recorded_plans(spark) as plans:
        yield
    for plan in plans:
        assert not _UNSCALABLE_PLAN_PATTERN.findall(plan), plan
