"""Helpers for running work on the cluster."""

import gc
import pickle
import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Below the number of objects that library imports create in a worker, but above what one task adds.
_MAX_GC_OBJECTS = 20_000


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently to keep the cluster utilized.

    The actions inherit the caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with each task, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


class PrePickledFunction:
    """A function pickled once for reuse across many short jobs. Unpickles as the plain function."""

    def __init__(self, function: Callable):
        self._function = function
        self._pickled = cloudpickle.dumps(function)

    def __call__(self, *args):
        return self._function(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def shorten_garbage_collection() -> None:
    """Exclude the worker's imported libraries from garbage collection. Call from within a task.

    A Python worker runs a full collection after every task, which can take longer than a short
    task itself. Frozen objects are still freed by reference counting.
    """
    if len(gc.get_objects()) > _MAX_GC_OBJECTS:
        gc.collect()
        gc.freeze()


pickle_module_by_value(__name__)
