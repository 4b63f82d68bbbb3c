"""Per-stage shuffle write metrics for Spark jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class DiskUsage:
    """Shuffle bytes written, with one entry per stage."""

    shuffled: list[int] = field(default_factory=list)


@contextmanager
def disk_use(spark: SparkSession) -> Iterator[DiskUsage]:
    """Measure shuffle writes for jobs run in the block. The result is populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    usage = DiskUsage()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield usage
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage in {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }:
        usage.shuffled.append(store.lastStageAttempt(stage).shuffleWriteBytes())
