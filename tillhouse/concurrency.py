"""Run independent Spark jobs concurrently, so small jobs use cores that large ones leave idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import CancelledError, Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any, TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 32

Item = TypeVar("Item")
Result = TypeVar("Result")
SubmitFn = Callable[..., Future]


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[SubmitFn]:
    """Yield a `submit(job, *args)` function that runs a job in a thread and returns its future.

    A job may wait on any job submitted before it, and the context exits once all jobs finish.
    The first failure cancels the context's running Spark jobs, prevents pending jobs from
    starting, and is re-raised on exit.
    """
    sc, tag = spark.sparkContext, uuid4().hex
    failures: list[BaseException] = []

    def abort(error: BaseException) -> None:
        failures.append(error)
        sc.cancelJobsWithTag(tag)

    def run(job: Callable[..., Any], *args: Any) -> Any:
        if failures:
            raise CancelledError("another job has failed")
        try:
            return job(*args)
        except BaseException as error:
            abort(error)
            raise

    def submit(job: Callable[..., Any], *args: Any) -> Future:
        return pool.submit(
            copy_context().run, inheritable_thread_target(spark)(run), job, *args
        )

    sc.addJobTag(tag)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        try:
            yield submit
        except BaseException as error:
            abort(error)
    sc.removeJobTag(tag)
    if failures:
        raise failures[0]


def parallel_map(
    spark: SparkSession, items: Iterable[Item], job: Callable[[Item], Result]
) -> list[Result]:
    """Apply `job` to each item concurrently and return the results in input order."""
    with side_by_side(spark) as submit:
        futures = [submit(job, item) for item in items]
    return [future.result() for future in futures]
