"""Concurrent submission of independent Spark jobs, so that one job's stragglers do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

Argument = TypeVar("Argument")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Argument], Result],
    arguments: Iterable[Argument],
) -> list[Result]:
    """Apply ``job`` to each argument in a thread pool and return the results in input order.

    Each call inherits the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), argument
            )
            for argument in arguments
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run ``jobs`` concurrently and return their results in order. See :func:`map_concurrently`."""
    return map_concurrently(spark, lambda job: job(), jobs)
