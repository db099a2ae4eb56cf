"""Measure the input and shuffle volume of Spark jobs from their stage metrics."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class JobMetrics:
    rows_read: int
    rows_shuffled: int
    bytes_shuffled: int


def measure_job_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> JobMetrics:
    """Run ``action`` and sum the stage metrics of all jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
    return JobMetrics(
        rows_read=sum(stage.inputRecords() for stage in stages),
        rows_shuffled=sum(stage.shuffleWriteRecords() for stage in stages),
        bytes_shuffled=sum(stage.shuffleWriteBytes() for stage in stages),
    )
