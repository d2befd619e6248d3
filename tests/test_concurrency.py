import time
from threading import Barrier

import pytest

from tillhouse.concurrency import MAX_CONCURRENT_JOBS, parallel_map, side_by_side


def test_parallel_map_runs_concurrently_and_preserves_order(spark):
    barrier = Barrier(3, timeout=30)

    def double(number):
        barrier.wait()
        return 2 * number

    assert parallel_map(spark, [3, 1, 2], double) == [6, 2, 4]


def test_chained_jobs_exceeding_pool_size_do_not_deadlock(spark):
    with side_by_side(spark) as submit:
        future = submit(lambda: 0)
        for _ in range(3 * MAX_CONCURRENT_JOBS):
            future = submit(lambda previous: previous.result() + 1, future)
    assert future.result() == 3 * MAX_CONCURRENT_JOBS


def test_first_failure_cancels_other_jobs(spark):
    def run_long_job():
        spark.sparkContext.setJobGroup("long", "a job to be cancelled")
        spark.range(10**10).selectExpr("max(xxhash64(id))").collect()

    def fail_after_long_job_starts():
        while not spark.sparkContext.statusTracker().getJobIdsForGroup("long"):
            time.sleep(0.05)
        raise OSError("the disk is full")

    calls_after_failure = []
    with pytest.raises(OSError, match="disk"), side_by_side(spark) as submit:
        long_job = submit(run_long_job)
        submit(fail_after_long_job_starts).exception()
        submit(calls_after_failure.append, True)
        long_job.result()
    assert "cancelled" in str(long_job.exception())
    assert calls_after_failure == []
    assert spark.range(5).count() == 5
