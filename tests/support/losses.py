"""Simulate executor loss in running jobs without a cluster."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession


def inject_task_and_shuffle_failures(spark: SparkSession) -> None:
    """Kill all running tasks and unregister all shuffle output."""
    sc = spark.sparkContext._jsc.sc()
    env = sc.env()
    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
    for task_id in sc.taskScheduler().taskIdToTaskSetManager().keySet().toArray():
        sc.killTaskAttempt(task_id, False, "lost on purpose")


@contextmanager
def losing_work(spark: SparkSession, pause: float = 0.4) -> Iterator[set[int]]:
    """Call :func:`inject_task_and_shuffle_failures` repeatedly and yield the affected job ids.

    Each injection waits until the previously affected jobs have finished, so that Spark's stage
    attempt limit is never reached.
    """
    tracker = spark.sparkContext.statusTracker()
    affected_job_ids = set()
    stop_event = threading.Event()

    def run_injection_loop() -> None:
        while not stop_event.wait(pause):
            if (
                active_job_ids := tracker.getActiveJobsIds()
            ) and affected_job_ids.isdisjoint(active_job_ids):
                inject_task_and_shuffle_failures(spark)
                affected_job_ids.update(active_job_ids, tracker.getActiveJobsIds())

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_injection_loop)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
    future.result()
