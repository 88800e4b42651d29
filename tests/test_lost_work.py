"""Test recovery from task failures and shuffle loss in row-numbering, iterative and write jobs."""

import time

import pytest
from pyspark import TaskContext
from shelftally.jobs import JOBS
from tests.support.background import ahead_of_time, get_selected_cases
from tests.support.losses import inject_task_and_shuffle_failures, losing_work

RETRY_SENSITIVE_JOBS = [
    "reconciliation_detail",
    "export_detail_workbooks",
    "merge_sales_resends",
    "refresh_consolidated_base",
    "upsert_store_master",
    "kpis_by_bu",
    "chain_abc_classes",
    "unit_price_outliers",
    "barcode_families",
    "stream_monthly_revenue",
]


def test_injected_failure_forces_shuffle_recomputation(spark):
    sc = spark.sparkContext
    timestamped_rdd = (
        sc.range(1, numSlices=1).map(lambda key: (key, time.time_ns())).partitionBy(1)
    )
    initial_rows = timestamped_rdd.collect()
    assert timestamped_rdd.collect() == initial_rows
    inject_task_and_shuffle_failures(spark)
    assert timestamped_rdd.collect() != initial_rows


def test_injected_failure_forces_retry_of_running_task(spark):
    def get_attempt_number(_) -> int:
        time.sleep(2)
        return TaskContext.get().attemptNumber()

    with losing_work(spark, pause=1):
        assert spark.sparkContext.range(1, numSlices=1).map(
            get_attempt_number
        ).collect() == [1]


@pytest.fixture(scope="module")
def disturbed(request, spark_at_scale, sample) -> dict:
    def run_job(job):
        return JOBS[job](spark_at_scale, sample).toArrow()

    cases = get_selected_cases(request, "job")
    with losing_work(spark_at_scale) as injected_failures, ahead_of_time(
        run_job, cases
    ) as get_result:
        results = {job: get_result(job) for (job,) in cases}
    assert injected_failures
    return results
