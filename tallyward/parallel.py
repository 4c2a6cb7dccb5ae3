"""Concurrent submission of independent Spark jobs, so that small jobs don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 12


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run all tasks to completion and return their results in order, or raise the first failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
