"""Count the Spark stages executed by an action."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


def count_stages(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of stages run by `action`, including from threads it starts."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sum(1 for stage in stages if stage and stage.numCompletedTasks)
