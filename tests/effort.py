"""Capture Spark task metrics for a block of code."""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from types import SimpleNamespace


@contextmanager
def effort(spark):
    """Yield metrics that are populated on exit: maxima across stages, plus total shuffle bytes."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    tracked_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]
    metrics.memory = max(stage.peakExecutionMemory() for stage in stages)
    metrics.shuffled_rows = max(stage.shuffleWriteRecords() for stage in stages)
    metrics.shuffled_bytes = max(stage.shuffleWriteBytes() for stage in stages)
    metrics.written_rows = max(stage.outputRecords() for stage in stages)
    metrics.all_shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
