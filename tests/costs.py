"""Measure the execution cost of Spark jobs from their stage metrics."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ExecutionMetrics:
    """Shuffle write bytes and rows, and the highest average rows per task among stages that hash or sort."""

    shuffled_bytes: int
    shuffled_rows: int
    rows_held: float


def measure_execution(
    spark: SparkSession, action: Callable[[], object]
) -> ExecutionMetrics:
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in {s for job in jobs for s in job.stageIds}
    ]
    rows_per_task = [
        (s.inputRecords() + s.shuffleReadRecords()) / s.numTasks()
        for s in stages
        if s.peakExecutionMemory()
    ]
    n_bytes = sum(s.shuffleWriteBytes() for s in stages)
    n_rows = sum(s.shuffleWriteRecords() for s in stages)
    return ExecutionMetrics(n_bytes, n_rows, max(rows_per_task, default=0))
