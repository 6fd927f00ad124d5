"""Concurrent submission of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from termloom.operators.staging import stage

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on all items concurrently, so straggler tasks do not leave executors idle.

    The jobs inherit the caller's job group, scheduler pool and scratch scope. All jobs finish
    before this returns or raises.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def stage_all(*tables: DataFrame) -> list[DataFrame]:
    """Stage several independent tables concurrently."""
    return run_in_parallel(tables[0].sparkSession, stage, tables)
