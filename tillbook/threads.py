"""Run independent job steps concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, steps: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Submit the steps' Spark jobs from a thread pool and return the results by step key.

    This keeps large tables from blocking small ones and straggler tasks from leaving the cluster
    idle. All steps finish before any exception is raised, so no write is in flight on restart.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(step))
            for key, step in steps.items()
        }
    return {key: future.result() for key, future in futures.items()}
