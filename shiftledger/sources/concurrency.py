"""Run independent Spark actions concurrently so that small ones don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 6

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `action` for each item under the caller's job group, and raise the first failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Wrap the action per item so that each thread gets its own copy of the local properties.
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Like `map_concurrently`, for actions without arguments; returns their results in order."""
    return list(map_concurrently(spark, lambda action: action(), actions).values())
