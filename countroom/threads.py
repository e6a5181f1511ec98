"""Run independent Spark jobs concurrently, so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Outcome], items: Iterable[Item]
) -> list[Outcome]:
    """Call ``job`` for each item in a thread pool, raising any error only after all calls finish.

    The calls inherit the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
