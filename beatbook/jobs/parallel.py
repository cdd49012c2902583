"""Submit independent Spark actions concurrently, so that the cluster does not idle between them."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_ACTIONS = 32


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits an action in the caller's job group. On exit, wait for all submitted actions."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        yield lambda action, *args: pool.submit(
            inheritable_thread_target(spark)(action), *args
        )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run the actions concurrently, wait for all to finish, and return their results in input order."""
    with side_by_side(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]
