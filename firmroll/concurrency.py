"""Helpers for running Spark actions concurrently and retrying on write conflicts."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from firmroll.errors import WriteConflictError

MAX_ATTEMPTS = 5


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run all actions concurrently and return their results in input order.

    Each action inherits the caller's job group and scratch scope.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def retry_on_conflict(job: Callable, *args: object) -> object:
    """Run a job, restarting it on write conflicts for up to ``MAX_ATTEMPTS`` total attempts."""
    for _ in range(MAX_ATTEMPTS - 1):
        with suppress(WriteConflictError):
            return job(*args)
    return job(*args)
